SELECT contract, nmi, suffix, read_date, count(*) AS readings, sum(m.kwh)::DECIMAL(22, 3) AS kwh,
       sum(if(quality = 'A', 0, m.kwh))::DECIMAL(22, 3) AS non_actual_kwh,
       max(m.kwh) AS peak_kwh, first(period_no ORDER BY m.kwh DESC, period_no) AS peak_period
FROM owned_readings m GROUP BY ALL
