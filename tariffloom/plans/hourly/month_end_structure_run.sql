SELECT side, tariff, component, strftime(cal_date, '%m') AS month_no, component_group, kva,
       count(*) AS hours, count(DISTINCT cal_date) AS days,
       min(cal_date) AS first_date, max(cal_date) AS last_date
FROM year_hours SEMI JOIN named_tariffs USING (side, tariff)
GROUP BY ALL
