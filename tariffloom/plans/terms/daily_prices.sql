-- The price of each component of a current tariff on each day on which it applies, or null.
SELECT d.side, d.tariff, d.component, d.cal_date, d.component_group, d.unit, d.kva, r.price
FROM (
    SELECT DISTINCT side, tariff, component, cal_date, component_group, kva,
           CASE component_group WHEN 'Fixed' THEN 'day' WHEN 'Demand' THEN 'demand' ELSE 'kWh' END
               AS unit
    FROM applying_hours WHERE version_flag = 'Active'
) d
LEFT JOIN component_rates r
  ON r.side = d.side AND r.tariff_code = d.tariff AND r.component_code = d.component
 AND r.unit = d.unit AND r.price IS NOT NULL
 AND d.cal_date >= coalesce(r.valid_from, '-infinity'::DATE)
 AND d.cal_date <= coalesce(r.valid_to, 'infinity'::DATE)
QUALIFY row_number() OVER (PARTITION BY d.side, d.tariff, d.component, d.cal_date
                           ORDER BY r.valid_from DESC NULLS LAST, r.rate_id DESC) = 1
