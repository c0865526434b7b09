SELECT contract, nmi, suffix, row_count, retail_values, network_values,
       row_id AS kept_row_id, retail_tariff, network_tariff
FROM kept_registers
JOIN (
    SELECT contract, nmi, suffix, count(*) AS row_count,
           count(DISTINCT [retail_tariff]) AS retail_values,
           count(DISTINCT [network_tariff]) AS network_values
    FROM contract_rows GROUP BY ALL
) USING (contract, nmi, suffix)
WHERE retail_values > 1 OR network_values > 1
