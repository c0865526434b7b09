SELECT *, april_windows = 1 AND holidays > 0 AS is_ok
FROM (
    SELECT y.cal_year, s.state, row_count, first_date, last_date,
           (SELECT count(*) FROM standard_time_windows w
            WHERE w.calendar_code = 'VIC' AND w.cal_year = y.cal_year) AS april_windows,
           (SELECT count(*) FROM state_holidays h
            WHERE h.state = s.state AND year(h.cal_date) = y.cal_year) AS holidays
    FROM (SELECT year(read_date)::INTEGER AS cal_year, count(*) AS row_count,
                 min(read_date) AS first_date, max(read_date) AS last_date
          FROM meter_readings WHERE read_date IS NOT NULL GROUP BY ALL) y,
         (SELECT DISTINCT state FROM current_patches WHERE state IS NOT NULL) s
)
