WITH sources AS (
    SELECT 'retail_tariffs' AS source_name, * FROM retail_tariffs
    UNION ALL BY NAME SELECT 'network_tariffs' AS source_name, * FROM network_tariffs
    UNION ALL BY NAME
    SELECT 'retail_component_timebands' AS source_name, * FROM retail_component_timebands
    UNION ALL BY NAME
    SELECT 'network_component_timebands' AS source_name, * FROM network_component_timebands
), cells AS (
    SELECT source_name, member_id, column_name, cell, split_part(source_name, '_', 1) AS side,
           CASE WHEN column_name = 'patch_id_code' THEN 'patch'
                WHEN column_name = 'default_network_tariff_code' THEN 'network tariff'
                WHEN column_name = 'tariff_code' THEN side || ' tariff'
                WHEN column_name SIMILAR TO '(c[0-9]+|tariff_component)_code'
                THEN side || ' component'
                WHEN column_name SIMILAR TO 'tb[0-9]+_code' THEN 'timeband' END AS kind
    FROM (SELECT * FROM sources WHERE row_state = 'Active' AND version_flag = 'Active')
    UNPIVOT (cell FOR column_name IN (COLUMNS('_code$')))
), codes AS (
    SELECT 'patch' AS kind, code, row_state, version_flag FROM patches
    UNION ALL SELECT 'timeband', code, row_state, version_flag FROM timebands
    UNION ALL SELECT side || ' component', code, row_state, version_flag FROM tariff_components
    UNION ALL SELECT 'retail tariff', code, row_state, version_flag FROM retail_tariffs
    UNION ALL SELECT 'network tariff', code, row_state, version_flag FROM network_tariffs
)
SELECT source_name, member_id, column_name, cell AS code,
       CASE WHEN count(k.code) = 0 THEN 'unknown' ELSE 'not_current' END AS reason
FROM cells c LEFT JOIN codes k ON k.kind = c.kind AND k.code = c.cell
WHERE c.kind IS NOT NULL
GROUP BY source_name, member_id, column_name, cell
HAVING count(*) FILTER (k.row_state = 'Active' AND k.version_flag = 'Active') = 0
