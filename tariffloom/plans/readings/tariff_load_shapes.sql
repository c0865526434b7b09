SELECT retail_tariff,
       if(isodow(read_date) >= 6 OR h.cal_date IS NOT NULL, 'rest', 'working') AS day_kind,
       period_no,
       count(*) AS readings, avg(kwh)::DOUBLE AS mean_kwh, max(kwh) AS max_kwh
FROM owned_readings
JOIN current_tariffs t ON t.side = 'retail' AND t.tariff = retail_tariff
JOIN current_patches p ON p.patch = t.patch
LEFT JOIN state_holidays h ON h.state = p.state AND h.cal_date = read_date
GROUP BY ALL
