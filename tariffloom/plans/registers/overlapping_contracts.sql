SELECT nmi, suffix, a.contract AS contract_a, b.contract AS contract_b,
       greatest(a.contract_start_date, b.contract_start_date) AS overlap_start,
       least(a.contract_end_date, b.contract_end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INTEGER AS overlap_days
FROM kept_registers a JOIN kept_registers b USING (nmi, suffix)
WHERE a.contract < b.contract AND coalesce(overlap_start <= overlap_end, true)
