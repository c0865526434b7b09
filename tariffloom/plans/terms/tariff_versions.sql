-- The tariffs of both sides and all versions that are not deleted.
SELECT version_flag, 'retail' AS side, code AS tariff, patch_id_code AS patch,
       retail_tariff_id AS tariff_structure, class_code, retail_tariff_type_code AS tariff_type,
       default_network_tariff_code AS default_network_tariff, kva_demand_code AS kva,
       NULL AS holiday_as_weekend, true AS holiday_flag,
       [c1_code, c2_code, c3_code, c4_code, c5_code,
        c6_code, c7_code, c8_code, c9_code, c10_code] AS slots
FROM retail_tariffs WHERE row_state = 'Active'
UNION ALL
SELECT version_flag, 'network', code, patch_id_code,
       network_tariff_id, netw_class_code, netw_tariff_structure_code,
       NULL, kva_demand_code, netw_holiday_as_weekend,
       coalesce(lower(netw_holiday_as_weekend) IN ('1', 'true', 'y', 'yes'), false),
       [c1_code, c2_code, c3_code, c4_code, c5_code, c6_code, c7_code, c8_code, c9_code, c10_code]
FROM network_tariffs WHERE row_state = 'Active'
