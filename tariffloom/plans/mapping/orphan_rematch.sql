WITH orphans AS MATERIALIZED (
    SELECT * FROM pair_hours WHERE NOT is_matched AND component_group IN ('Usage', 'CL')
)
SELECT retail_tariff, network_tariff, r.retail_component, n.network_component,
       r.component_group AS retail_group, n.component_group AS network_group,
       registers, count(*) AS shared_hours
FROM orphans r
JOIN orphans n USING (retail_tariff, network_tariff, cal_date, cal_hour)
JOIN (SELECT retail_tariff, network_tariff, count(*) AS registers FROM kept_registers GROUP BY ALL)
USING (retail_tariff, network_tariff)
WHERE r.retail_component IS NOT NULL AND n.network_component IS NOT NULL
GROUP BY ALL
