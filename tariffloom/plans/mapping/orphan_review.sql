WITH sided AS (
    SELECT *, unnest(['retail', 'network']) AS side, unnest(['network', 'retail']) AS other_side,
           unnest([retail_tariff, network_tariff]) AS tariff,
           unnest([network_tariff, retail_tariff]) AS other_tariff
    FROM kept_registers
), group_hours AS MATERIALIZED (
    SELECT DISTINCT side AS other_side, tariff AS other_tariff, component_group, cal_date, cal_hour,
           true AS is_partnered
    FROM year_hours
), counted AS (
    SELECT side, tariff, other_tariff, component, component_group, component_name, component_l1,
           component_l2, component_l3, kva, tariff_type,
           count(*) - count(is_partnered) AS orphan_hours, count(*) AS all_hours
    FROM (SELECT DISTINCT side, other_side, tariff, other_tariff FROM sided)
    JOIN year_hours USING (side, tariff)
    LEFT JOIN group_hours USING (other_side, other_tariff, component_group, cal_date, cal_hour)
    GROUP BY ALL
)
SELECT contract, nmi, suffix, r.side, component, r.tariff, r.other_tariff, c.component_group,
       CASE WHEN r.other_tariff IS NULL THEN 'no_tariff'
            WHEN t.tariff IS NULL THEN 'unknown_tariff'
            WHEN p.code IS NULL THEN 'no_patch'
            WHEN g.other_tariff IS NULL THEN 'no_group'
            ELSE 'other_hours' END AS reason,
       orphan_hours, all_hours AS applying_hours, component_name, component_l1, component_l2,
       component_l3, c.kva,
       IF(r.side = 'retail', c.tariff_type, network_tariff_type) AS tariff_type,
       r.class_code, r.patch, contract_start_date, contract_end_date
FROM sided r
JOIN counted c
  ON c.side = r.side AND c.tariff = r.tariff AND c.other_tariff IS NOT DISTINCT FROM r.other_tariff
LEFT JOIN current_tariffs t ON t.side = r.other_side AND t.tariff = r.other_tariff
LEFT JOIN patches p ON p.code = t.patch AND p.row_state = 'Active' AND p.version_flag = 'Active'
LEFT JOIN (SELECT DISTINCT other_side, other_tariff, component_group FROM group_hours) g
  ON g.other_side = r.other_side AND g.other_tariff = r.other_tariff
 AND g.component_group = c.component_group
WHERE orphan_hours > 0
