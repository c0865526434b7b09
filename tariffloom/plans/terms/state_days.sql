-- For every state of any patch, null included, the days that some job looks at.
SELECT s.state, d.cal_date,
       strftime(d.cal_date, '%m-%d') AS month_day,
       d.cal_date BETWEEN DATE '2020-07-01' AND DATE '2021-06-30' AS in_tariff_year,
       isodow(d.cal_date) >= 6 AS is_weekend,
       EXISTS (SELECT 1 FROM state_holidays h
               WHERE h.cal_date = d.cal_date AND h.state = s.state) AS is_holiday,
       CASE WHEN EXISTS (SELECT 1 FROM standard_time_windows w
                         WHERE w.calendar_code = 'VIC' AND w.cal_year = year(d.cal_date)
                           AND d.cal_date BETWEEN w.start_date AND w.end_date)
            THEN 'OFF' ELSE 'ON' END AS dst_flag,
       (SELECT CASE WHEN count(*) = 0 OR bool_or(d.cal_date BETWEEN w.start_date AND w.end_date)
                    THEN 'OFF' ELSE 'ON' END
        FROM standard_time_windows w
        WHERE w.calendar_code = s.state AND w.cal_year = year(d.cal_date)) AS own_dst_flag
FROM (SELECT DISTINCT state_code AS state FROM patches) s,
     (SELECT range::DATE AS cal_date
      FROM range(DATE '2020-02-01', DATE '2021-07-01', INTERVAL 1 DAY)
      UNION
      SELECT read_date FROM meter_readings WHERE read_date IS NOT NULL) d
