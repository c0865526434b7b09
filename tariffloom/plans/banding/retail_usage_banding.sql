SELECT contract, nmi, suffix, cal_month, component AS retail_component, retail_tariff,
       component_group, count(*) AS readings, sum(kwh)::DECIMAL(22, 3) AS kwh
FROM charged_readings WHERE side = 'retail' AND is_energy
GROUP BY ALL
