SELECT timeband, state, holiday_flag, cal_date, hours
FROM timeband_days
JOIN (SELECT version_flag, timeband, list(cal_hour ORDER BY cal_hour) AS hours
      FROM timeband_times GROUP BY ALL) USING (version_flag, timeband)
WHERE version_flag = 'Active' AND fits AND in_tariff_year
  AND state IN (SELECT state FROM current_patches)
