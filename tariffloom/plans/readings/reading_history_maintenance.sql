WITH first AS (
    SELECT *, (read_date < DATE '2020-07-01') IS TRUE AS selected FROM meter_readings
), second AS (
    SELECT * REPLACE (
        (kwh < 0 AND received_at::DATE BETWEEN '2020-10-01' AND '2020-12-31') IS TRUE AS selected)
    FROM first WHERE NOT selected
), third AS (
    SELECT * REPLACE (IF(selected, NULL, kwh) AS kwh,
                      read_date IS NULL AND received_at < DATE '2020-10-01' AS selected)
    FROM second
), fourth AS (
    SELECT * REPLACE (EXISTS (
        FROM kept_registers r
        WHERE r.nmi = m.nmi AND r.suffix = m.suffix
          AND m.read_date <= r.contract_end_date AND r.contract_end_date < DATE '2020-10-01'
    ) AS selected)
    FROM (SELECT * REPLACE (IF(selected, received_at::DATE - 1, read_date) AS read_date)
          FROM third) m
), states AS (
    SELECT 1 AS next_no, * FROM first UNION ALL SELECT 2, * FROM second
    UNION ALL SELECT 3, * FROM third UNION ALL SELECT 4, * FROM fourth
    UNION ALL SELECT 5, * FROM fourth WHERE NOT selected
)
SELECT statement_no, coalesce(strftime(read_date, '%Y-%m'), 'none') AS cal_month,
       count(*) FILTER (next_no = statement_no) AS rows_before,
       count(*) FILTER (next_no = statement_no AND selected) AS rows_affected,
       count(*) FILTER (next_no > statement_no) AS rows_after,
       coalesce(sum(kwh) FILTER (next_no > statement_no), 0)::DECIMAL(22, 3) AS kwh_after
FROM (SELECT *, unnest([next_no - 1, next_no]) AS statement_no FROM states)
WHERE statement_no BETWEEN 1 AND 4 GROUP BY ALL
