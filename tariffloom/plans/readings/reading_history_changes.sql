WITH stored AS (
    SELECT reading_id, nmi, suffix, period_no, read_date, kwh, received_at, count(*) AS copies
    FROM meter_readings GROUP BY ALL
), repaired AS (
    SELECT *,
           IF(kwh < 0 AND received_at::DATE BETWEEN '2020-10-01' AND '2020-12-31', NULL, kwh)
               AS new_kwh,
           IF(read_date IS NULL AND received_at < DATE '2020-10-01',
              received_at::DATE - 1, read_date) AS new_date
    FROM stored
), judged AS (
    SELECT *, (read_date < DATE '2020-07-01') IS TRUE OR EXISTS (
        FROM kept_registers r
        WHERE r.nmi = m.nmi AND r.suffix = m.suffix
          AND m.new_date <= r.contract_end_date AND r.contract_end_date < DATE '2020-10-01'
    ) AS purged
    FROM repaired m
)
SELECT reading_id, IF(purged, 'deleted', 'updated') AS change, copies, nmi, suffix, period_no,
       read_date AS read_date_before, IF(purged, NULL, new_date) AS read_date_after,
       kwh AS kwh_before, IF(purged, NULL, new_kwh) AS kwh_after
FROM judged
WHERE purged OR new_kwh IS DISTINCT FROM kwh OR new_date IS DISTINCT FROM read_date
