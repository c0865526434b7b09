-- The true counts that the job estimates.
SELECT network_tariff, coalesce(cal_month, 'all') AS cal_month, count(DISTINCT nmi) AS sites,
       min(read_date) AS first_date, max(read_date) AS last_date
FROM owned_readings m WHERE network_tariff IS NOT NULL
GROUP BY network_tariff, ROLLUP (m.cal_month)
