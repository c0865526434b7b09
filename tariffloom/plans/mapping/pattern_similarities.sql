-- The similarity of every retail tariff to every candidate, of which the job need only find a best.
WITH patterns AS MATERIALIZED (
    SELECT DISTINCT side, tariff, patch, component_l3, cal_date, cal_hour
    FROM year_hours WHERE component_group IN ('Usage', 'CL', 'Solar') AND component_l3 IS NOT NULL
), sizes AS (
    SELECT side, tariff, patch, count(*) AS size FROM patterns GROUP BY ALL
), shared AS (
    SELECT r.tariff AS retail_tariff, n.tariff AS network_tariff, count(*) AS size
    FROM patterns r JOIN patterns n USING (patch, component_l3, cal_date, cal_hour)
    WHERE r.side = 'retail' AND n.side = 'network' GROUP BY ALL
)
SELECT r.tariff AS retail_tariff, r.patch, n.tariff AS network_tariff,
       coalesce(s.size / (r.size + n.size - s.size), 0) AS similarity
FROM sizes r
JOIN sizes n ON r.side = 'retail' AND n.side = 'network' AND r.patch = n.patch
LEFT JOIN shared s ON s.retail_tariff = r.tariff AND s.network_tariff = n.tariff
