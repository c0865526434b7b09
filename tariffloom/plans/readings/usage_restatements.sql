WITH at_close AS (
    SELECT * FROM valid_readings
    WHERE received_at < date_trunc('month', read_date) + INTERVAL 1 MONTH + INTERVAL 4 DAY
    QUALIFY row_number() OVER (PARTITION BY nmi, suffix, start_at
                               ORDER BY received_at DESC, reading_id DESC) = 1
)
SELECT nmi, suffix, n.cal_month,
       count(*) FILTER (c.kwh IS NULL) AS late_periods,
       count(*) FILTER (c.kwh != n.kwh) AS revised_periods,
       coalesce(sum(c.kwh), 0)::DECIMAL(22, 3) AS kwh_at_close,
       sum(n.kwh)::DECIMAL(22, 3) AS kwh_now
FROM latest_readings n LEFT JOIN at_close c USING (nmi, suffix, start_at)
GROUP BY ALL HAVING late_periods > 0 OR revised_periods > 0
