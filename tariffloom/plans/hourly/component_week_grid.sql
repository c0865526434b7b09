SELECT side, tariff, component, weekday_no, cal_hour, days, days / all_days AS day_share
FROM (SELECT side, tariff, component, isodow(cal_date)::INTEGER AS weekday_no, cal_hour,
             count(*) AS days
      FROM year_hours GROUP BY ALL)
JOIN (SELECT isodow(range)::INTEGER AS weekday_no, count(*) AS all_days
      FROM range(DATE '2020-07-01', DATE '2021-07-01', INTERVAL 1 DAY) GROUP BY ALL)
USING (weekday_no)
