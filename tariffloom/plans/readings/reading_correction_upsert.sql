WITH arrivals AS (
    SELECT *, CASE WHEN received_at < DATE '2021-01-01' THEN 1
                   WHEN received_at < DATE '2021-04-01' THEN 2 ELSE 3 END AS arrived_in
    FROM valid_readings
), batches (batch_no) AS (VALUES (1), (2), (3)),
stored AS (
    SELECT batch_no, min(arrived_in) < batch_no AS was_stored,
           max(arrived_in) = batch_no AS in_batch,
           last(kwh ORDER BY received_at, reading_id) AS kwh
    FROM batches JOIN arrivals ON arrived_in <= batch_no
    GROUP BY batch_no, nmi, suffix, start_at
)
SELECT batch_no, count(*) FILTER (was_stored) AS rows_before,
       count(*) FILTER (NOT was_stored) AS rows_inserted,
       count(*) FILTER (was_stored AND in_batch) AS rows_replaced,
       count(kwh) AS rows_after, coalesce(sum(kwh), 0)::DECIMAL(22, 3) AS kwh_after
FROM batches LEFT JOIN stored USING (batch_no)
GROUP BY batch_no
