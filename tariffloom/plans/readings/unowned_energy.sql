SELECT nmi, suffix, cal_month, coalesce(is_known, false) AS has_register,
       count(DISTINCT read_date) AS days, sum(kwh)::DECIMAL(22, 3) AS kwh
FROM latest_readings
ANTI JOIN owned_readings USING (reading_id)
LEFT JOIN (SELECT DISTINCT nmi, suffix, true AS is_known FROM kept_registers) USING (nmi, suffix)
GROUP BY ALL
