-- The standing readings that have an owner, with the owner's attributes.
SELECT m.*, r.contract, r.patch, r.retail_tariff, r.retail_tariff_type, r.network_tariff
FROM latest_readings m
JOIN kept_registers r USING (nmi, suffix)
WHERE coalesce(r.contract_start_date <= m.read_date, true)
  AND coalesce(m.read_date <= r.contract_end_date, true)
QUALIFY row_number() OVER (PARTITION BY m.reading_id
                           ORDER BY r.contract_start_date DESC NULLS LAST, r.row_id) = 1
