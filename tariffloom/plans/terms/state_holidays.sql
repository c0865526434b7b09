-- Each day and jurisdiction with a public holiday.
SELECT DISTINCT
       calendar_day AS cal_date,
       CASE WHEN code LIKE '%VIC%' THEN 'VIC' WHEN code LIKE '%SA%' THEN 'SA'
            WHEN code LIKE '%ACT%' THEN 'ACT' WHEN code LIKE '%QLD%' THEN 'QLD'
            WHEN code LIKE '%NSW%' THEN 'NSW' ELSE 'NEM' END AS state
FROM (
    SELECT calendar_day,
           translate(calendar_code,
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM calendar_holidays
)
WHERE calendar_day IS NOT NULL
