WITH changes AS (
    SELECT tariff AS network_tariff, component, cal_date + to_hours(cal_hour) AS hour_start,
           max(version_flag) AS only_in
    FROM applying_hours
    WHERE side = 'network' AND in_tariff_year AND version_flag IN ('Active', 'Draft')
    GROUP BY ALL HAVING count(*) = 1
)
SELECT network_tariff, count(DISTINCT hour_start) AS changed_hours, min(hour_start) AS first_change,
       count(*) FILTER (only_in = 'Draft') AS rows_added,
       count(*) FILTER (only_in = 'Active') AS rows_removed,
       (SELECT count(*) FROM kept_registers r
        WHERE r.network_tariff = c.network_tariff) AS registers
FROM changes c GROUP BY network_tariff
