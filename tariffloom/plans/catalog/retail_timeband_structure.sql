SELECT tariff AS retail_tariff, component AS retail_component, timeband,
       date_from, date_to, time_from, time_to, weekday, class_code, default_network_tariff,
       patch, kva, component_name, tariff_type AS retail_tariff_type,
       component_l1, component_l2, component_l3
FROM structure_rows WHERE side = 'retail' AND version_flag = 'Active'
