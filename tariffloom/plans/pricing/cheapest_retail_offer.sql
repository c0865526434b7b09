WITH trials AS MATERIALIZED (
    SELECT m.contract, m.nmi, m.suffix, m.retail_tariff, c.tariff, m.reading_id,
           m.read_date AS cal_date, m.cal_hour, m.kwh,
           IF(c.kva = 'Y', round(2 * sqrt(kwh ** 2 + coalesce(kvarh, 0) ** 2), 3)::DECIMAL(22, 3),
              2 * kwh) AS demand
    FROM owned_readings m
    JOIN current_tariffs o ON o.side = 'retail' AND o.tariff = m.retail_tariff
    JOIN current_tariffs c
      ON c.side = 'retail' AND c.patch IS NOT DISTINCT FROM o.patch
     AND c.class_code IS NOT DISTINCT FROM o.class_code
     AND c.tariff_type IS NOT DISTINCT FROM o.tariff_type
    WHERE m.read_date BETWEEN DATE '2020-07-01' AND DATE '2021-06-30'
), hits AS MATERIALIZED (
    SELECT t.*, component, component_group IN ('Usage', 'CL', 'Solar') AS is_energy
    FROM trials t
    LEFT JOIN (SELECT * FROM year_hours WHERE side = 'retail') USING (tariff, cal_date, cal_hour)
), quantities AS (
    SELECT contract, nmi, suffix, tariff, price,
           CASE unit WHEN 'day' THEN 1 WHEN 'kWh' THEN kwh
                ELSE max(demand) OVER (PARTITION BY contract, nmi, suffix, tariff, component,
                                                    date_trunc('month', cal_date))
           END::DECIMAL(22, 3) AS quantity
    FROM (SELECT DISTINCT contract, nmi, suffix, tariff, cal_date FROM trials)
    JOIN (SELECT * FROM daily_prices WHERE side = 'retail') USING (tariff, cal_date)
    LEFT JOIN (
        SELECT contract, nmi, suffix, tariff, cal_date, component,
               sum(kwh) AS kwh, max(demand) AS demand
        FROM hits GROUP BY ALL
    ) USING (contract, nmi, suffix, tariff, cal_date, component)
), costs AS (
    SELECT contract, nmi, suffix, retail_tariff, tariff,
           IF(is_covered AND is_priced, amount, NULL)::DECIMAL(30, 8) AS cost
    FROM (
        SELECT contract, nmi, suffix, retail_tariff, tariff,
               count(DISTINCT reading_id) = count(DISTINCT IF(is_energy, reading_id, NULL))
                   AS is_covered
        FROM hits GROUP BY ALL
    )
    LEFT JOIN (
        SELECT contract, nmi, suffix, tariff, sum(quantity * price) AS amount,
               count(price) = count(*) AS is_priced
        FROM quantities WHERE quantity IS NOT NULL GROUP BY ALL
    ) USING (contract, nmi, suffix, tariff)
)
SELECT *, (current_cost - best_cost)::DECIMAL(30, 8) AS saving
FROM (
    SELECT contract, nmi, suffix, retail_tariff, count(cost) AS offers,
           max(cost) FILTER (tariff = retail_tariff) AS current_cost,
           first(tariff ORDER BY cost, tariff != retail_tariff, tariff) FILTER (cost IS NOT NULL)
               AS best_tariff,
           min(cost) AS best_cost
    FROM costs GROUP BY ALL
)
