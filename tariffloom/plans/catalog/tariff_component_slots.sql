SELECT side, tariff, slot_name, s.component,
       CASE WHEN s.component IS NULL THEN 'empty'
            WHEN component_group IS NULL THEN 'unknown'
            ELSE 'known' END AS status,
       component_group
FROM (
    SELECT side, tariff, 'c' || slot || '_code' AS slot_name, slots[slot] AS component
    FROM current_tariffs, range(1, 11) numbers (slot)
) s
LEFT JOIN (
    SELECT DISTINCT side, tariff, component, component_group
    FROM filled_slots WHERE version_flag = 'Active'
) USING (side, tariff, component)
