-- Per version, each hour at which a component applies under a tariff, once.
SELECT DISTINCT version_flag, side, tariff, component, cal_date, cal_hour, in_tariff_year,
       component_group, component_name, component_l1, component_l2, component_l3,
       tariff_type, default_network_tariff, kva, patch, state
FROM structure_hours WHERE fits
