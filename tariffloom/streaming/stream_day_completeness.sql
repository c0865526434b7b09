SELECT nmi, suffix, read_date, len(seen)::INTEGER AS periods,
       [p::INTEGER FOR p IN range(1, 49) IF NOT list_contains(seen, p)] AS missing_periods,
       first_received, last_received,
       CASE WHEN len(seen) = 48 THEN last_new_period END AS completed_at
FROM (
    SELECT nmi, suffix, read_date, list(period_no) AS seen, min(earliest) AS first_received,
           max(latest) AS last_received, max(earliest) AS last_new_period
    FROM (SELECT nmi, suffix, read_date, period_no,
                 min(received_at) AS earliest, max(received_at) AS latest
          FROM valid_readings GROUP BY ALL)
    GROUP BY ALL
)
