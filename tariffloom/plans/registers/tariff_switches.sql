WITH sided AS (
    SELECT m.nmi, m.suffix, m.read_date, m.start_at, m.kwh, o.contract,
           unnest(['retail', 'network']) AS side,
           unnest([o.retail_tariff, o.network_tariff]) AS tariff
    FROM latest_readings m LEFT JOIN owned_readings o USING (reading_id)
), stays AS (
    SELECT nmi, suffix, side, tariff, min(read_date) AS first_date, max(read_date) AS last_date,
           first(contract ORDER BY start_at) AS contract, count(*) AS readings,
           sum(kwh)::DECIMAL(22, 3) AS kwh
    FROM (
        SELECT *, row_number() OVER (PARTITION BY nmi, suffix, side ORDER BY start_at)
                  - row_number() OVER (PARTITION BY nmi, suffix, side, tariff ORDER BY start_at)
                      AS stay
        FROM sided
    )
    GROUP BY nmi, suffix, side, tariff, stay
)
SELECT nmi, suffix, side, first_date AS switch_date, contract,
       lag(tariff) OVER history AS old_tariff, tariff AS new_tariff,
       lag(last_date) OVER history AS last_date_before,
       lag(readings) OVER history AS readings_before, lag(kwh) OVER history AS kwh_before,
       readings AS readings_after, kwh AS kwh_after
FROM stays
WINDOW history AS (PARTITION BY nmi, suffix, side ORDER BY first_date)
QUALIFY last_date_before IS NOT NULL
