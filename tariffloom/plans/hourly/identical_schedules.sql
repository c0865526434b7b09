SELECT side, tariff, min(tariff) OVER alike AS representative, count(*) OVER alike AS group_size,
       schedule_size
FROM (
    SELECT side, tariff, count(*) AS schedule_size,
           md5(string_agg(entry, '|' ORDER BY entry)) AS digest
    FROM (SELECT side, tariff, concat_ws(' ', cal_date, cal_hour, component) AS entry
          FROM year_hours)
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY side, digest)
