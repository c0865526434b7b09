-- The days that estimates are tested on, with their true values and the baseline.
SELECT nmi, suffix, unnest(range(1, 49))::INTEGER AS period_no, read_date,
       unnest(day_kwh) AS actual_kwh, unnest(day_before) AS baseline_kwh
FROM (
    SELECT *, lag(day_kwh) OVER (meter ORDER BY read_date) AS day_before
    FROM whole_days
    WINDOW meter AS (PARTITION BY nmi, suffix)
    QUALIFY count(*) OVER meter >= 8 AND read_date = max(read_date) OVER meter
)
