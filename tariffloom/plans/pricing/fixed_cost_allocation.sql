WITH costs AS (
    SELECT contract, nmi, suffix, strftime(cal_date, '%Y-%m') AS cal_month, retail_tariff,
           network_tariff, sum(price)::DECIMAL(22, 5) AS fixed_cost
    FROM kept_registers JOIN daily_prices ON side = 'network' AND tariff = network_tariff
    WHERE component_group = 'Fixed' AND price IS NOT NULL
      AND cal_date BETWEEN greatest(contract_start_date, DATE '2020-07-01')
                       AND least(contract_end_date, DATE '2021-06-30')
    GROUP BY ALL
), slots AS (
    SELECT tariff, tariff_type, component,
           (component_l3 LIKE '%Supply Charge%' OR component_l3 LIKE '%Minimum Charge%') IS TRUE
               AS is_supply,
           bool_or(is_supply) OVER (PARTITION BY tariff) AS has_supply
    FROM filled_slots WHERE side = 'retail' AND version_flag = 'Active'
), receivers AS (
    SELECT DISTINCT tariff AS retail_tariff, component,
           IF(has_supply, 'supply_charge', 'split') AS basis,
           count(*) OVER (PARTITION BY tariff, component) / count(*) OVER (PARTITION BY tariff)
               AS share
    FROM slots WHERE IF(has_supply, is_supply, coalesce(tariff_type, '') NOT IN ('Solar', 'Gas'))
)
SELECT contract, nmi, suffix, cal_month, component AS retail_component, retail_tariff,
       network_tariff, coalesce(basis, 'unallocated') AS basis, fixed_cost,
       coalesce(share, 1) AS share, coalesce(share, 1) * fixed_cost::DOUBLE AS amount
FROM costs LEFT JOIN receivers USING (retail_tariff)
