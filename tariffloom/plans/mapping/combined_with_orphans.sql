SELECT contract, nmi, suffix, retail_component, network_component,
       CASE WHEN is_matched THEN 'matched'
            ELSE if(retail_component IS NULL, 'network', 'retail')
                 || if(component_group IN ('Usage', 'CL'), '_usage_cl', '_other')
       END AS output_name,
       component_group, count(*) AS hours, min(cal_date) AS first_date, max(cal_date) AS last_date
FROM kept_registers r
JOIN pair_hours h ON h.retail_tariff IS NOT DISTINCT FROM r.retail_tariff
                 AND h.network_tariff IS NOT DISTINCT FROM r.network_tariff
GROUP BY ALL
