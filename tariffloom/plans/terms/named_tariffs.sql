-- A row for each time that a raw contract row names a tariff.
SELECT 'retail' AS side, retail_tariff AS tariff, contract
FROM contract_registers WHERE retail_tariff IS NOT NULL
UNION ALL
SELECT 'network', network_tariff, contract
FROM contract_registers WHERE network_tariff IS NOT NULL
