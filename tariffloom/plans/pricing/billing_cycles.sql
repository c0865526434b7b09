SELECT c.contract, c.nmi, c.suffix, cycle_no, cycle_start, cycle_end, billing_day,
       count(m.kwh) AS readings, coalesce(sum(m.kwh), 0)::DECIMAL(22, 3) AS kwh
FROM register_cycles c
LEFT JOIN owned_readings m
  ON m.contract = c.contract AND m.nmi = c.nmi AND m.suffix = c.suffix
 AND m.read_date BETWEEN cycle_start AND cycle_end
GROUP BY ALL
