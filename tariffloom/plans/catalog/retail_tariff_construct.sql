WITH retail AS (SELECT * FROM filled_slots WHERE side = 'retail' AND version_flag = 'Active'),
totals AS (
    SELECT tariff, count(*) AS slot_count,
           count(*) FILTER (component_l3 LIKE '%Supply Charge%'
                            OR component_l3 LIKE '%Minimum Charge%') > 0 AS charges_supply
    FROM retail GROUP BY tariff
)
SELECT tariff AS retail_tariff, patch, tariff_structure, class_code,
       tariff_type AS retail_tariff_type, default_network_tariff, component AS retail_component,
       component_name, component_l1, component_l2, component_l3, calculation_type,
       CASE WHEN charges_supply THEN 'Yes' ELSE 'No' END AS has_supply_charge,
       CASE WHEN charges_supply OR tariff_type IN ('Solar', 'Gas') THEN NULL
            ELSE 1 / slot_count END AS fixed_cost_proportion,
       CASE WHEN tariff_type IN ('Primary Elec', 'Solar') THEN tariff_type
            WHEN tariff IN (SELECT controlled_load_2_code FROM regulatory_definitions)
            THEN 'Controlled Load 2'
            ELSE 'Controlled Load 1' END AS regulated_type
FROM retail JOIN totals USING (tariff)
