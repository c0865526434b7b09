SELECT DISTINCT o.patch, o.class_code, load_no, retail_tariff,
       CASE WHEN t.tariff IS NULL THEN 'unknown'
            WHEN t.tariff_type IS DISTINCT FROM 'Controlled Load' THEN 'other_type'
            WHEN NOT coalesce(t.patch = o.patch, false) THEN 'other_patch'
            ELSE 'ok' END AS status
FROM (
    SELECT patch_code AS patch, class_code, unnest([1, 2]) AS load_no,
           unnest([controlled_load_1_code, controlled_load_2_code]) AS retail_tariff
    FROM regulatory_definitions
) o
LEFT JOIN current_tariffs t ON t.side = 'retail' AND t.tariff = retail_tariff
WHERE retail_tariff IS NOT NULL
