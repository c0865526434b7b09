WITH banded AS MATERIALIZED (
    SELECT *, sum(kwh) OVER (PARTITION BY retail_tariff, network_tariff, side, component) AS all_kwh
    FROM charged_readings WHERE is_energy
)
SELECT r.retail_tariff, r.network_tariff, r.component AS retail_component,
       n.component AS network_component, component_group,
       count(DISTINCT [r.contract, r.nmi, r.suffix]) AS registers,
       sum(r.kwh)::DECIMAL(22, 3) AS kwh,
       sum(r.kwh)::DOUBLE / nullif(max(r.all_kwh), 0) AS retail_share
FROM banded r JOIN banded n USING (reading_id, component_group)
WHERE r.side = 'retail' AND n.side = 'network'
GROUP BY ALL
