SELECT side, tariff, component, state,
       count(*) FILTER (own) AS hours_gained, count(*) FILTER (usual) AS hours_lost
FROM (
    SELECT side, tariff, component, state, cal_date, cal_hour,
           bool_or(fits) AS usual, bool_or(fits_own_dst) AS own
    FROM structure_hours WHERE version_flag = 'Active' AND in_tariff_year GROUP BY ALL
)
WHERE usual != own
GROUP BY ALL
