SELECT nmi, suffix, read_date + to_minutes(30 * (period_no - 1)) AS interval_start,
       read_date, period_no,
       (last(kwh ORDER BY received_at, reading_id) FILTER (kwh IS NOT NULL))::DOUBLE AS kwh,
       (last(kvarh ORDER BY received_at, reading_id) FILTER (kvarh IS NOT NULL))::DOUBLE AS kvarh,
       last(quality ORDER BY received_at, reading_id) FILTER (quality IS NOT NULL) AS quality
FROM judged_readings WHERE verdict NOT IN ('missing_key', 'bad_period')
GROUP BY ALL
