SELECT hour_start::DATE AS cal_date, strftime(hour_start, '%H') AS hr,
       tariff AS network_tariff, component AS network_component, timeband
FROM structure_rows, range(DATE '2020-07-01', DATE '2021-07-01', INTERVAL 1 HOUR) hours (hour_start)
WHERE version_flag = 'Active' AND side = 'network'
