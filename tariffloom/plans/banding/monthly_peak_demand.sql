SELECT contract, nmi, suffix, cal_month, component AS network_component, network_tariff, unit,
       count(*) AS readings, 2 * sqrt(max(squared)) AS peak_demand,
       first(start_at ORDER BY squared DESC, start_at) AS peak_start
FROM (
    SELECT *, if(kva = 'Y', 'kVA', 'kW') AS unit, if(kva = 'Y', coalesce(kvarh, 0), 0) AS reactive,
           kwh::DECIMAL(20, 3) * kwh + reactive::DECIMAL(20, 3) * reactive AS squared
    FROM charged_readings WHERE side = 'network' AND component_group = 'Demand'
)
GROUP BY ALL
