WITH counts AS (
    SELECT count(*) AS loaded, count(*) FILTER (network_tariff IS NULL) AS loaded_nulls,
           count(*) FILTER (stays) AS kept,
           count(*) FILTER (stays AND network_tariff IS NULL) AS kept_nulls,
           count(*) FILTER (stays AND coalesce(network_tariff, default_network_tariff) IS NULL)
               AS unfilled
    FROM (SELECT *, coalesce(contract_end_date >= DATE '2020-07-01', true) AS stays
          FROM contract_registers)
    LEFT JOIN current_tariffs ON side = 'retail' AND tariff = retail_tariff
)
SELECT unnest([1, 2, 3]) AS statement_no, unnest([0, loaded, kept]) AS rows_before,
       unnest([loaded, kept, kept]) AS rows_after,
       unnest([loaded_nulls, kept_nulls, unfilled]) AS null_network_after
FROM counts
