WITH starts AS (
    SELECT DISTINCT contract_start_date AS as_of FROM contract_registers WHERE as_of IS NOT NULL
), ranges AS (
    SELECT as_of, 'before_day' AS convention, (as_of - INTERVAL 1 YEAR)::DATE AS lo, as_of - 1 AS hi
    FROM starts
    UNION ALL SELECT as_of, 'through_day', (as_of - INTERVAL 1 YEAR)::DATE + 1, as_of FROM starts
    UNION ALL
    SELECT as_of, 'month_end', (last_day(as_of) - INTERVAL 1 YEAR)::DATE + 1, last_day(as_of)
    FROM starts
    UNION ALL SELECT as_of, 'last_365', as_of - 364, as_of FROM starts
)
SELECT as_of, convention, cal_date,
       row_number() OVER (PARTITION BY as_of, convention ORDER BY cal_date)::INTEGER AS day_no
FROM (SELECT *, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS cal_date FROM ranges)
WHERE convention = 'last_365' OR strftime(cal_date, '%m-%d') != '02-29'
