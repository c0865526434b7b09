-- Each owned reading against every component, of either side, that applies at its hour.
SELECT m.*, h.component, h.component_group, h.state, h.kva,
       h.component_group IN ('Usage', 'CL', 'Solar') AS is_energy
FROM (
    SELECT *, unnest(['retail', 'network']) AS side,
           unnest([retail_tariff, network_tariff]) AS tariff
    FROM owned_readings
) m
JOIN applying_hours h
  ON h.version_flag = 'Active' AND h.side = m.side AND h.tariff = m.tariff
 AND h.cal_date = m.read_date AND h.cal_hour = m.cal_hour
