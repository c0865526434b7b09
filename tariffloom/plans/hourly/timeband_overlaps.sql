SELECT side, tariff, component, count(*) AS hours, count(*) FILTER (cover > 1) AS overlap_hours,
       sum(cover - 1)::BIGINT AS surplus_rows, max(cover) AS max_cover,
       min(cal_date + to_hours(cal_hour)) FILTER (cover > 1) AS first_overlap
FROM (
    SELECT side, tariff, component, cal_date, cal_hour, count(*) AS cover
    FROM structure_hours WHERE version_flag = 'Active' AND in_tariff_year AND fits GROUP BY ALL
)
GROUP BY ALL HAVING max_cover > 1
