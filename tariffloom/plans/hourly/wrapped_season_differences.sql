SELECT side, tariff, component,
       count(*) FILTER (usual) AS hours, count(*) FILTER (legacy) AS legacy_hours
FROM (
    SELECT side, tariff, component, cal_date, cal_hour,
           bool_or(fits) AS usual, bool_or(fits_legacy) AS legacy
    FROM structure_hours WHERE version_flag = 'Active' AND in_tariff_year GROUP BY ALL
)
GROUP BY ALL HAVING hours != legacy_hours
