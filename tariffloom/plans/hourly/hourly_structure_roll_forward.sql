SELECT side, tariff, component,
       count(*) FILTER (cal_date <= DATE '2021-01-31') AS rows_before,
       count(*) FILTER (cal_date < DATE '2020-03-01') AS rows_removed,
       count(*) FILTER (cal_date > DATE '2021-01-31') AS rows_added,
       count(*) FILTER (cal_date >= DATE '2020-03-01') AS rows_after
FROM applying_hours
WHERE version_flag = 'Active' AND cal_date BETWEEN DATE '2020-02-01' AND DATE '2021-02-28'
  AND cal_date != DATE '2020-02-29'
GROUP BY ALL
