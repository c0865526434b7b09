-- For each pair of tariffs in the contract rows, the hourly full outer match of its components.
WITH pairs AS MATERIALIZED (
    SELECT min(row_id) AS pair_id, retail_tariff, network_tariff
    FROM contract_registers GROUP BY ALL
), retail AS (
    SELECT pair_id, cal_date, cal_hour, component_group, component AS retail_component
    FROM pairs JOIN year_hours ON side = 'retail' AND tariff = retail_tariff
), network AS (
    SELECT pair_id, cal_date, cal_hour, component_group, component AS network_component
    FROM pairs JOIN year_hours ON side = 'network' AND tariff = network_tariff
)
SELECT *, retail_component IS NOT NULL AND network_component IS NOT NULL AS is_matched
FROM (SELECT * FROM retail FULL JOIN network USING (pair_id, cal_date, cal_hour, component_group))
JOIN pairs USING (pair_id)
