-- All readings of each network component in ascending order, whose quantiles the job estimates.
SELECT network_tariff, component AS network_component, list_sort(list(kwh)) AS loads
FROM charged_readings WHERE side = 'network' AND is_energy
GROUP BY ALL
