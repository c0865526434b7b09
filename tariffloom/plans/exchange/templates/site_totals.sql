-- The raw rows and their energy per site, for one range of days and one quality.
SELECT :first_day AS first_day, quality, nmi, count(*) AS row_count, sum(kwh) AS kwh
FROM {meter_readings}
WHERE read_date BETWEEN :first_day AND :last_day AND quality = :quality
GROUP BY quality, nmi
