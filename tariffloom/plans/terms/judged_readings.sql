-- The raw readings, each with its verdict.
SELECT *,
       CASE WHEN nmi IS NULL OR suffix IS NULL OR read_date IS NULL THEN 'missing_key'
            WHEN period_no IS NULL OR period_no < 1 OR period_no > 48 THEN 'bad_period'
            WHEN kwh IS NULL THEN 'missing_value'
            WHEN kwh < 0 THEN 'negative_value'
            ELSE 'valid' END AS verdict
FROM meter_readings
