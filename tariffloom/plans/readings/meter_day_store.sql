-- An owner can change only where a contract starts or has just ended. Days are numbers here.
WITH claims AS (
    SELECT nmi, suffix, contract, row_id,
           coalesce(contract_start_date - DATE '1970-01-01', -1e9)::INT AS first_day,
           coalesce(contract_end_date - DATE '1970-01-01', 1e9)::INT AS last_day
    FROM kept_registers
), pieces AS (
    SELECT *, lead(day) OVER meter - 1 AS until, row_number() OVER meter AS piece_no
    FROM (SELECT DISTINCT nmi, suffix, unnest([first_day, last_day + 1]) AS day FROM claims)
    WINDOW meter AS (PARTITION BY nmi, suffix ORDER BY day)
), won AS (
    SELECT * FROM pieces JOIN claims USING (nmi, suffix) WHERE day BETWEEN first_day AND last_day
    QUALIFY row_number() OVER (PARTITION BY nmi, suffix, day ORDER BY first_day DESC, row_id) = 1
), spans AS (
    SELECT nmi, suffix, contract, min(day) AS first_day, max(until) AS last_day
    FROM (SELECT *, piece_no - row_number() OVER (PARTITION BY row_id ORDER BY day) AS run FROM won)
    GROUP BY nmi, suffix, contract, run
), days AS (
    SELECT nmi, suffix, read_date - DATE '1970-01-01' AS day, count(*) AS periods, sum(kwh) AS kwh
    FROM latest_readings GROUP BY ALL
)
SELECT s.nmi, s.suffix,
       DATE '1970-01-01' + nullif(first_day, -1e9) AS span_start,
       DATE '1970-01-01' + nullif(last_day, 1e9) AS span_end,
       contract, count(day) AS days, count(*) FILTER (periods = 48) AS complete_days,
       coalesce(sum(periods), 0)::BIGINT AS readings, coalesce(sum(kwh), 0)::DECIMAL(22, 3) AS kwh
FROM spans s
LEFT JOIN days d ON d.nmi = s.nmi AND d.suffix = s.suffix AND day BETWEEN first_day AND last_day
GROUP BY ALL
