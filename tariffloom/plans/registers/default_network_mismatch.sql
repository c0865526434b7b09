SELECT contract, nmi, suffix, retail_tariff, network_tariff, r.default_network_tariff,
       n.tariff IS NOT NULL AS network_known,
       CASE WHEN network_known THEN r.kva IS DISTINCT FROM n.kva END AS kva_differs
FROM kept_registers
JOIN current_tariffs r ON r.side = 'retail' AND r.tariff = retail_tariff
LEFT JOIN current_tariffs n ON n.side = 'network' AND n.tariff = network_tariff
WHERE r.default_network_tariff IS NOT NULL
  AND (network_tariff IS NULL OR network_tariff != r.default_network_tariff)
