SELECT side, tariff, coalesce(u.row_count, 0) AS row_count, coalesce(u.contracts, 0) AS contracts,
       CASE WHEN u.row_count IS NULL THEN 'unused'
            WHEN is_listed IS NULL THEN 'not_in_catalog'
            WHEN is_structured IS NULL THEN 'no_structure'
            ELSE 'in_scope' END AS status
FROM (SELECT side, tariff, count(*) AS row_count, count(DISTINCT contract) AS contracts
      FROM named_tariffs GROUP BY ALL) u
FULL JOIN (SELECT side, tariff, true AS is_listed FROM current_tariffs) USING (side, tariff)
LEFT JOIN (SELECT DISTINCT side, tariff, true AS is_structured
           FROM structure_rows WHERE version_flag = 'Active') USING (side, tariff)
