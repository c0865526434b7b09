SELECT *, date_diff('minute', gap_start, gap_end) // 30 AS missing_periods
FROM (
    SELECT nmi, suffix, start_at + INTERVAL 30 MINUTE AS gap_start,
           lead(start_at) OVER (PARTITION BY nmi, suffix ORDER BY start_at) AS gap_end
    FROM latest_readings
)
WHERE gap_start < gap_end
