SELECT tariff AS retail_tariff, count(*) AS component_count,
       count(DISTINCT component_l3) AS type_count,
       coalesce(string_agg(DISTINCT component_l3, ',' ORDER BY component_l3), '') AS charge_types
FROM filled_slots WHERE side = 'retail' AND version_flag = 'Active'
GROUP BY tariff
