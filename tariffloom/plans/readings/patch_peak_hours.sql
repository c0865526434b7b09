SELECT patch,
       row_number() OVER (PARTITION BY patch
                          ORDER BY kwh DESC, cal_date, cal_hour)::INTEGER AS peak_rank,
       cal_date, cal_hour, kwh, meters
FROM (
    SELECT patch, read_date AS cal_date, cal_hour, sum(kwh)::DECIMAL(22, 3) AS kwh,
           count(DISTINCT [nmi, suffix]) AS meters
    FROM owned_readings
    WHERE patch IS NOT NULL AND retail_tariff_type IS DISTINCT FROM 'Solar' GROUP BY ALL
)
QUALIFY peak_rank <= 10
