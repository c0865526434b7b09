WITH banded AS MATERIALIZED (SELECT * FROM charged_readings WHERE is_energy)
SELECT retail_tariff, network_tariff, side, component, component_group,
       count(*) AS readings, sum(kwh)::DECIMAL(22, 3) AS kwh
FROM banded own
WHERE NOT EXISTS (
    SELECT 1 FROM banded other
    WHERE other.reading_id = own.reading_id AND other.component_group = own.component_group
      AND other.side != own.side
)
GROUP BY ALL
