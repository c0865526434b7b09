-- The meter days with all 48 standing readings, listed in period order.
SELECT nmi, suffix, read_date, sum(kwh) AS total_kwh, list(kwh ORDER BY period_no) AS day_kwh
FROM latest_readings GROUP BY ALL HAVING count(*) = 48
