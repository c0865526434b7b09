SELECT date_trunc('quarter', read_date)::DATE AS first_day, quality, nmi,
       count(*) AS row_count, sum(kwh)::DECIMAL(22, 3) AS kwh
FROM meter_readings
WHERE read_date BETWEEN DATE '2020-07-01' AND DATE '2021-06-30' AND quality IN ('A', 'E', 'S')
GROUP BY ALL
