-- Per version, each slot of a tariff that names a known component, with that component's group.
SELECT t.*, c.component_name, c.component_l1, c.component_l2, c.component_l3, c.calculation_type,
       CASE WHEN component_l1 = 'Fixed' THEN 'Fixed'
            WHEN component_l3 = 'Solar' THEN 'Solar'
            WHEN 'Controlled Load' IN (component_l3, tariff_type) THEN 'CL'
            WHEN component_l3 = 'Demand' THEN 'Demand'
            ELSE 'Usage' END AS component_group
FROM (SELECT * EXCLUDE (slots), unnest(slots) AS component FROM tariff_versions) t
JOIN tariff_components c
  ON c.side = t.side AND c.code = t.component
 AND c.version_flag = t.version_flag AND c.row_state = 'Active'
