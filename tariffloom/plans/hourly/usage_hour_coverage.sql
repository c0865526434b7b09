WITH counts AS MATERIALIZED (
    SELECT side, tariff, cal_date + to_hours(cal_hour) AS hour_start, count(*) AS components
    FROM year_hours WHERE component_group = 'Usage' GROUP BY ALL
)
SELECT side, tariff,
       count(*) FILTER (components IS NULL) AS uncovered_hours,
       count(*) FILTER (components = 1) AS single_hours,
       count(*) FILTER (components > 1) AS multiple_hours,
       min(hour_start) FILTER (components IS NULL) AS first_uncovered
FROM (SELECT DISTINCT side, tariff FROM counts)
CROSS JOIN range(DATE '2020-07-01', DATE '2021-07-01', INTERVAL 1 HOUR) hours (hour_start)
LEFT JOIN counts USING (side, tariff, hour_start)
GROUP BY ALL
