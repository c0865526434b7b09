SELECT nmi, suffix, read_date, total_kwh::DECIMAL(22, 3) AS total_kwh,
       [kwh::DOUBLE / total_kwh FOR kwh IN day_kwh] AS profile
FROM whole_days WHERE total_kwh > 0
