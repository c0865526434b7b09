SELECT contract, nmi, suffix, scenario, component AS network_component, tariff AS network_tariff,
       count(*) AS readings, sum(kwh)::DECIMAL(22, 3) AS kwh
FROM (
    SELECT m.*, read_date AS cal_date, unnest(['actual', 'default']) AS scenario,
           unnest([network_tariff, default_network_tariff]) AS tariff
    FROM owned_readings m JOIN current_tariffs t ON t.side = 'retail' AND t.tariff = retail_tariff
    WHERE default_network_tariff IS NOT NULL
      AND default_network_tariff IS DISTINCT FROM network_tariff
)
JOIN applying_hours USING (tariff, cal_date, cal_hour)
WHERE version_flag = 'Active' AND side = 'network' AND component_group IN ('Usage', 'CL', 'Solar')
GROUP BY ALL
