-- The raw contract attributes with their site.
SELECT *, left(contract_pod, 10) AS nmi,
       contract IS NULL OR contract_pod IS NULL OR suffix IS NULL AS is_keyless
FROM contract_registers
