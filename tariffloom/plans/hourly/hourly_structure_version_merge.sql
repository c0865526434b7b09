SELECT tariff AS retail_tariff, component AS retail_component,
       count(old_group) AS rows_before,
       count(*) FILTER (old_group IS NULL) AS rows_inserted,
       count(*) FILTER (old_group != new_group) AS rows_updated,
       count(*) FILTER (new_group IS NULL) AS rows_deleted,
       count(new_group) AS rows_after
FROM (
    SELECT tariff, component, cal_date, cal_hour,
           max(component_group) FILTER (version_flag = 'Prior') AS old_group,
           max(component_group) FILTER (version_flag = 'Active') AS new_group
    FROM applying_hours
    WHERE side = 'retail' AND in_tariff_year AND version_flag IN ('Prior', 'Active')
    GROUP BY ALL
)
GROUP BY ALL
