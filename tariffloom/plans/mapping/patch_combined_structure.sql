SELECT row_id, cal_date, retail_component, network_component,
       contract, nmi, suffix, component_group,
       CASE WHEN is_matched THEN 'both' WHEN network_component IS NULL THEN 'retail_only'
            ELSE 'network_only' END AS match_side,
       list_sort(list(cal_hour)) AS hours
FROM (
    SELECT * FROM contract_rows WHERE patch = 'KELDOR'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY contract, nmi, suffix)
) r
JOIN pair_hours h ON h.retail_tariff IS NOT DISTINCT FROM r.retail_tariff
                 AND h.network_tariff IS NOT DISTINCT FROM r.network_tariff
GROUP BY ALL
