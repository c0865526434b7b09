WITH priced AS MATERIALIZED (
    SELECT c.*, p.price
    FROM charged_readings c JOIN daily_prices p USING (side, tariff, component)
    WHERE is_energy AND p.cal_date = c.read_date
)
SELECT r.contract, r.nmi, r.suffix, strftime(r.read_date, '%Y-%m') AS cal_month,
       r.component AS retail_component, n.component AS network_component,
       r.retail_tariff, r.network_tariff, r.component_group,
       count(*) AS readings, sum(r.kwh)::DECIMAL(22, 3) AS kwh,
       coalesce(sum(r.kwh) FILTER (r.price + n.price IS NULL), 0)::DECIMAL(22, 3) AS unpriced_kwh,
       (sum(r.kwh::DECIMAL(22, 3) * r.price) FILTER (n.price IS NOT NULL))::DECIMAL(30, 8)
           AS retail_amount,
       (sum(r.kwh::DECIMAL(22, 3) * n.price) FILTER (r.price IS NOT NULL))::DECIMAL(30, 8)
           AS network_amount,
       sum(r.kwh::DECIMAL(22, 3) * (r.price - n.price))::DECIMAL(30, 8) AS margin
FROM priced r JOIN priced n USING (reading_id, component_group)
WHERE r.side = 'retail' AND n.side = 'network'
GROUP BY ALL
