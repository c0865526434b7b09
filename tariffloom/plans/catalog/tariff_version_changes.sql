WITH defined AS (
    SELECT version_flag, side, tariff, patch, tariff_type, list_sort(list_distinct(slots)) AS parts
    FROM tariff_versions
)
SELECT side, tariff,
       CASE WHEN a.parts IS NULL THEN 'added' WHEN b.parts IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       a.patch AS old_patch, b.patch AS new_patch,
       [c FOR c IN coalesce(b.parts, []) IF NOT list_contains(coalesce(a.parts, []), c)]
           AS components_added,
       [c FOR c IN coalesce(a.parts, []) IF NOT list_contains(coalesce(b.parts, []), c)]
           AS components_removed
FROM (SELECT * FROM defined WHERE version_flag = 'Prior') a
FULL JOIN (SELECT * FROM defined WHERE version_flag = 'Active') b USING (side, tariff)
WHERE a.parts IS DISTINCT FROM b.parts OR a.patch IS DISTINCT FROM b.patch
   OR a.tariff_type IS DISTINCT FROM b.tariff_type
