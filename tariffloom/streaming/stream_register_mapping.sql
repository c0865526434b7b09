SELECT contract, nmi, suffix, retail_component, network_component, row_id, component_group,
       count(*) AS shared_hours
FROM kept_registers JOIN pair_hours USING (retail_tariff, network_tariff)
WHERE is_matched
GROUP BY ALL
