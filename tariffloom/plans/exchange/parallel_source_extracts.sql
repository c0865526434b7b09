WITH catalog_rows AS (
    SELECT 'patches' AS source_name, row_state, version_flag FROM patches
    UNION ALL SELECT 'timebands', row_state, version_flag FROM timebands
    UNION ALL SELECT 'tariff_components', row_state, version_flag FROM tariff_components
    UNION ALL SELECT 'retail_tariffs', row_state, version_flag FROM retail_tariffs
    UNION ALL SELECT 'network_tariffs', row_state, version_flag FROM network_tariffs
    UNION ALL
    SELECT 'retail_component_timebands', row_state, version_flag FROM retail_component_timebands
    UNION ALL
    SELECT 'network_component_timebands', row_state, version_flag FROM network_component_timebands
)
SELECT source_name, 'ok' AS status, row_count, NULL::VARCHAR AS error_text
FROM (
    SELECT source_name,
           count(*) FILTER (row_state = 'Active' AND version_flag = 'Active') AS row_count
    FROM catalog_rows GROUP BY ALL
    UNION ALL SELECT 'regulatory_definitions', count(*) FROM regulatory_definitions
    UNION ALL SELECT 'dst_windows', count(*) FROM dst_windows
    UNION ALL SELECT 'calendar_holidays', count(*) FROM calendar_holidays
    UNION ALL SELECT 'contract_registers', count(*) FROM contract_registers
)
