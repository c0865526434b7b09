SELECT row_id, contract, nmi, suffix,
       CASE WHEN is_keyless THEN 'missing_key'
            WHEN row_id > min(row_id) OVER (PARTITION BY contract, nmi, suffix) THEN 'repeat'
            WHEN contract_end_date < contract_start_date THEN 'bad_dates'
            WHEN r.tariff IS NULL THEN 'unknown_retail'
            WHEN n.tariff IS NULL THEN 'unknown_network'
            WHEN NOT coalesce(c.patch = r.patch AND c.patch = n.patch, false) THEN 'patch_mismatch'
            ELSE 'ok' END AS verdict
FROM contract_rows c
LEFT JOIN current_tariffs r ON r.side = 'retail' AND r.tariff = c.retail_tariff
LEFT JOIN current_tariffs n ON n.side = 'network' AND n.tariff = c.network_tariff
