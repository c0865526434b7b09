SELECT nmi, cal_month,
       sum(imported)::DECIMAL(22, 3) AS import_kwh, sum(exported)::DECIMAL(22, 3) AS export_kwh,
       sum(greatest(imported - exported, 0))::DECIMAL(22, 3) AS net_import_kwh,
       sum(greatest(exported - imported, 0))::DECIMAL(22, 3) AS net_export_kwh,
       max(imported - exported)::DECIMAL(22, 3) AS peak_net_kwh
FROM (
    SELECT nmi, cal_month, start_at, sum(if(retail_tariff_type = 'Solar', 0, kwh)) AS imported,
           sum(if(retail_tariff_type = 'Solar', kwh, 0)) AS exported
    FROM owned_readings GROUP BY ALL
)
GROUP BY ALL
