-- The valid readings, repeats included, with their place in time.
SELECT *,
       read_date + to_minutes(30 * (period_no - 1)) AS start_at,
       (period_no - 1) // 2 AS cal_hour,
       strftime(read_date, '%Y-%m') AS cal_month
FROM judged_readings WHERE verdict = 'valid'
