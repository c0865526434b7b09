SELECT side, tariff, component, min(hour_start) AS start_at,
       max(hour_start) + INTERVAL 1 HOUR AS end_at, count(*) AS hours
FROM (
    SELECT side, tariff, component, cal_date + to_hours(cal_hour) AS hour_start,
           row_number() OVER (PARTITION BY side, tariff, component
                              ORDER BY cal_date, cal_hour) AS place
    FROM year_hours
)
GROUP BY side, tariff, component, hour_start - to_hours(place)
