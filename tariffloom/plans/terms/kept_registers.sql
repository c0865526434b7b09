-- The registers: the first row of each complete key.
SELECT * FROM contract_rows WHERE NOT is_keyless
QUALIFY row_id = min(row_id) OVER (PARTITION BY contract, nmi, suffix)
