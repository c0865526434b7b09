SELECT source_name, member_id, code, version_flag, patch_id_code,
       component_sort_order::DOUBLE AS sort_order,
       CASE WHEN year(parsed) >= 1 AND last_changed IN (strftime(parsed, '%Y-%m-%d %H:%M:%S'),
                                                        strftime(parsed, '%Y-%m-%d %H:%M:%S.%g'))
            THEN parsed END AS changed_at,
       last_changed IS NOT NULL AND changed_at IS NULL AS unreadable
FROM (
    SELECT *, CASE WHEN last_changed LIKE '____-%' THEN try_cast(last_changed AS TIMESTAMP) END
              AS parsed
    FROM (SELECT 'retail_tariffs' AS source_name, * FROM retail_tariffs
          UNION ALL BY NAME SELECT 'network_tariffs' AS source_name, * FROM network_tariffs
          UNION ALL BY NAME SELECT 'tariff_components' AS source_name, * FROM tariff_components)
)
