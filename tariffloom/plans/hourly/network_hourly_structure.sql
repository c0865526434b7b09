SELECT tariff AS network_tariff, component AS network_component, cal_date, cal_hour, kva,
       component_l1, component_l2, component_l3, state, component_group
FROM year_hours SEMI JOIN named_tariffs USING (side, tariff)
WHERE side = 'network'
