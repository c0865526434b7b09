SELECT DISTINCT tariff AS retail_tariff, component AS retail_component, cal_date,
       strftime(cal_date, '%m') AS month_no, default_network_tariff,
       component_l1, component_l2, component_l3,
       CASE WHEN component_l1 = 'Fixed' THEN 'Fixed'
            WHEN component_l3 = 'Controlled Load' THEN 'CL'
            WHEN component_l3 IN ('Solar', 'Demand') THEN component_l3
            ELSE 'Usage' END AS component_group
FROM structure_days
WHERE version_flag = 'Active' AND side = 'retail' AND fuel_code = '01' AND fits AND in_tariff_year
