SELECT contract, nmi, suffix, cal_month, component AS network_component, network_tariff, unit,
       count(*) OVER charge AS readings, 2 * sqrt(squared) AS peak_demand, start_at AS peak_start
FROM (
    SELECT *, if(kva = 'Y', 'kVA', 'kW') AS unit, if(kva = 'Y', coalesce(kvarh, 0), 0) AS reactive,
           kwh::DECIMAL(20, 3) * kwh + reactive::DECIMAL(20, 3) * reactive AS squared
    FROM charged_readings WHERE side = 'network' AND component_group = 'Demand'
)
WINDOW charge AS (PARTITION BY contract, nmi, suffix, cal_month, component)
QUALIFY row_number() OVER (charge ORDER BY squared DESC, start_at) = 1
