SELECT contract, nmi, suffix, side, component, strftime(cal_date, '%Y-%m') AS cal_month, tariff,
       component_group, count(DISTINCT cal_date) AS days, count(*) AS hours
FROM (
    SELECT *, unnest(['retail', 'network']) AS side,
           unnest([retail_tariff, network_tariff]) AS tariff
    FROM kept_registers
)
JOIN year_hours USING (side, tariff)
WHERE coalesce(contract_start_date <= cal_date, true)
  AND coalesce(cal_date <= contract_end_date, true)
GROUP BY ALL
