SELECT contract, nmi, suffix, cal_month, row_count, hours
FROM kept_registers
JOIN (
    SELECT retail_tariff, network_tariff, strftime(cal_date, '%Y-%m') AS cal_month,
           count(*) AS row_count, count(DISTINCT cal_date + to_hours(cal_hour)) AS hours
    FROM pair_hours WHERE is_matched GROUP BY ALL
) USING (retail_tariff, network_tariff)
