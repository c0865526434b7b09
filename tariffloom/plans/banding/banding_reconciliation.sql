SELECT m.cal_month,
       CASE WHEN k.nmi IS NULL THEN 'no_register'
            WHEN o.contract IS NULL THEN 'no_contract'
            WHEN t.tariff IS NULL THEN 'no_tariff'
            WHEN c.components IS NULL THEN 'no_component'
            WHEN c.components = 1 THEN 'banded_once'
            ELSE 'banded_many' END AS outcome,
       count(*) AS readings, count(DISTINCT [m.nmi, m.suffix]) AS meters,
       sum(m.kwh)::DECIMAL(22, 3) AS kwh
FROM latest_readings m
LEFT JOIN (SELECT DISTINCT nmi, suffix FROM kept_registers) k
       ON k.nmi = m.nmi AND k.suffix = m.suffix
LEFT JOIN owned_readings o ON o.reading_id = m.reading_id
LEFT JOIN current_tariffs t ON t.side = 'retail' AND t.tariff = o.retail_tariff
LEFT JOIN (SELECT reading_id, count(*) AS components FROM charged_readings
           WHERE side = 'retail' AND is_energy GROUP BY ALL) c ON c.reading_id = m.reading_id
GROUP BY ALL
