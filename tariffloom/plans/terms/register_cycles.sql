-- Each step either moves a billing day on by one day, or accepts it and begins the next cycle.
WITH RECURSIVE closed AS (
    SELECT state, list(cal_date) AS holidays FROM state_holidays GROUP BY state
), steps AS (
    SELECT contract, nmi, suffix, contract_end_date, coalesce(holidays, []) AS holidays,
           1 AS cycle_no, coalesce(contract_start_date, DATE '2020-07-01') AS cycle_start,
           (cycle_start + INTERVAL 1 MONTH)::DATE AS billing_day
    FROM kept_registers LEFT JOIN closed USING (state)
    UNION ALL
    SELECT contract, nmi, suffix, contract_end_date, holidays,
           IF(moves, cycle_no, cycle_no + 1), IF(moves, cycle_start, billing_day),
           IF(moves, billing_day + 1, (billing_day + INTERVAL 1 MONTH)::DATE)
    FROM (SELECT *, isodow(billing_day) > 5 OR list_contains(holidays, billing_day) AS moves
          FROM steps)
    WHERE cycle_start <= least(contract_end_date, DATE '2024-12-31')
)
SELECT contract, nmi, suffix, cycle_no, cycle_start,
       least(billing_day - 1, contract_end_date) AS cycle_end, billing_day
FROM steps
WHERE cycle_start <= least(contract_end_date, DATE '2024-12-31')
  AND isodow(billing_day) <= 5 AND NOT list_contains(holidays, billing_day)
