SELECT r.patch, p.state,
       CASE WHEN p.fuel_code = '01' THEN 'Electricity'
            WHEN p.patch IS NOT NULL THEN 'Gas' END AS fuel,
       count(*) AS registers, count(DISTINCT contract) AS contracts, count(DISTINCT nmi) AS sites,
       count(DISTINCT [retail_tariff, network_tariff]) AS tariff_pairs,
       min(contract_start_date) AS first_start, max(contract_start_date) AS last_start
FROM kept_registers r LEFT JOIN current_patches p ON p.patch = r.patch
GROUP BY ALL
