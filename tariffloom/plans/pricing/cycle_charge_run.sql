WITH metered AS (
    SELECT contract, nmi, suffix, side, component, read_date AS cal_date, sum(kwh) AS kwh,
           max(IF(kva = 'Y',
                  round(2 * sqrt(kwh ** 2 + coalesce(kvarh, 0) ** 2), 3)::DECIMAL(22, 3),
                  2 * kwh)) AS demand
    FROM charged_readings GROUP BY ALL
), quantities AS (
    SELECT contract, nmi, suffix, side, component, cycle_no, cycle_start, cycle_end, billing_day,
           tariff, component_group, unit, price,
           CASE unit WHEN 'day' THEN 1 WHEN 'kWh' THEN kwh
                ELSE max(demand) OVER (PARTITION BY contract, nmi, suffix, side, component, cycle_no)
           END::DECIMAL(22, 3) AS day_quantity
    FROM (
        SELECT *, unnest(['retail', 'network']) AS side,
               unnest([retail_tariff, network_tariff]) AS tariff
        FROM kept_registers JOIN register_cycles USING (contract, nmi, suffix)
        WHERE cycle_start >= DATE '2020-07-01' AND cycle_end <= DATE '2021-06-30'
    )
    JOIN daily_prices USING (side, tariff)
    LEFT JOIN metered USING (contract, nmi, suffix, side, component, cal_date)
    WHERE cal_date BETWEEN cycle_start AND cycle_end
)
SELECT contract, nmi, suffix, side, component, cycle_no, cycle_start, cycle_end, billing_day,
       tariff, component_group, unit, count(*) AS days, count(*) - count(price) AS unpriced_days,
       sum(day_quantity)::DECIMAL(22, 3) AS quantity,
       sum(day_quantity * price)::DECIMAL(30, 8) AS amount
FROM quantities WHERE day_quantity IS NOT NULL GROUP BY ALL
