SELECT contract, nmi, suffix, cal_month, component AS network_component, network_tariff,
       component_group, count(*) AS readings, sum(m.kwh)::DECIMAL(22, 3) AS kwh,
       sum(if(h.cal_date IS NULL, 0, m.kwh))::DECIMAL(22, 3) AS holiday_kwh
FROM charged_readings m
LEFT JOIN state_holidays h ON h.state = m.state AND h.cal_date = m.read_date
WHERE side = 'network' AND is_energy
GROUP BY ALL
