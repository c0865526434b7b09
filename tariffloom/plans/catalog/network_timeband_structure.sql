SELECT tariff AS network_tariff, component AS network_component, timeband,
       date_from, date_to, time_from, time_to, weekday, class_code, patch, kva, holiday_as_weekend,
       tariff_type AS network_type, component_l1, component_l2, component_l3
FROM structure_rows WHERE side = 'network' AND version_flag = 'Active'
