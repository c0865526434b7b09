-- The windows that begin in April, when standard time does.
SELECT calendar_code, year(start_date) AS cal_year, start_date, end_date
FROM dst_windows WHERE month(start_date) = 4
