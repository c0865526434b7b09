-- Per version, every combination of a filled slot, a link, one of its slots and that timeband.
SELECT s.*, l.timeband, b.date_from, b.date_to, b.time_from, b.time_to, b.weekday
FROM filled_slots s
JOIN (
    SELECT side, version_flag, tariff_code AS tariff, tariff_component_code AS component,
           unnest([tb1_code, tb2_code, tb3_code, tb4_code, tb5_code,
                   tb6_code, tb7_code, tb8_code, tb9_code, tb10_code]) AS timeband
    FROM (SELECT 'retail' AS side, * FROM retail_component_timebands
          UNION ALL
          SELECT 'network', * FROM network_component_timebands)
    WHERE row_state = 'Active'
) l USING (side, version_flag, tariff, component)
JOIN timebands b
  ON b.code = l.timeband AND b.version_flag = s.version_flag AND b.row_state = 'Active'
