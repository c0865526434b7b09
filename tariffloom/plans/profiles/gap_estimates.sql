WITH meters AS (
    SELECT nmi, suffix, avg(kwh::DOUBLE) AS average_kwh,
           unnest(generate_series(greatest(min(start_at), TIMESTAMP '2020-07-01'),
                                  least(max(start_at), TIMESTAMP '2021-06-30 23:30:00'),
                                  INTERVAL 30 MINUTE)) AS start_at
    FROM latest_readings GROUP BY nmi, suffix
), missing AS (
    SELECT nmi, suffix, start_at::DATE AS read_date, average_kwh,
           (2 * hour(start_at) + minute(start_at) // 30 + 1)::INTEGER AS period_no
    FROM meters ANTI JOIN latest_readings USING (nmi, suffix, start_at)
), samples AS (
    SELECT nmi, suffix, read_date, period_no, average_kwh,
           IF(count(*) FILTER (is_earlier AND is_alike) >= 3,
              median(kwh) FILTER (is_earlier AND is_alike), NULL) AS similar_kwh,
           median(kwh) FILTER (is_earlier) AS earlier_kwh, median(kwh) AS later_kwh
    FROM (
        SELECT m.*, r.kwh::DOUBLE AS kwh, r.read_date < m.read_date AS is_earlier,
               (isodow(m.read_date) >= 6) = (isodow(r.read_date) >= 6) AS is_alike
        FROM missing m LEFT JOIN latest_readings r USING (nmi, suffix, period_no)
    )
    GROUP BY ALL
)
SELECT nmi, suffix, read_date, period_no,
       coalesce(similar_kwh, earlier_kwh, later_kwh, average_kwh) AS estimated_kwh,
       CASE WHEN similar_kwh IS NOT NULL THEN 'similar_days'
            WHEN earlier_kwh IS NOT NULL THEN 'earlier_days'
            WHEN later_kwh IS NOT NULL THEN 'later_days'
            ELSE 'meter_average' END AS basis
FROM samples
