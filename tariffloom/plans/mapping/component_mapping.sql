WITH sizes AS MATERIALIZED (
    SELECT side, tariff, component, count(*) AS hours FROM year_hours GROUP BY ALL
), shared AS (
    SELECT retail_tariff, network_tariff, retail_component, network_component, component_group,
           registers, count(*) AS shared_hours
    FROM pair_hours
    JOIN (SELECT retail_tariff, network_tariff, count(*) AS registers
          FROM kept_registers GROUP BY ALL)
    USING (retail_tariff, network_tariff)
    WHERE is_matched GROUP BY ALL
)
SELECT shared.*, shared_hours / r.hours AS retail_share, shared_hours / n.hours AS network_share
FROM shared
JOIN sizes r ON r.side = 'retail' AND r.tariff = retail_tariff AND r.component = retail_component
JOIN sizes n ON n.side = 'network' AND n.tariff = network_tariff AND n.component = network_component
