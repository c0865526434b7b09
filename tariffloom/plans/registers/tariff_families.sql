WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT row_id, side, tariff, side || ':' || tariff AS label
    FROM (SELECT row_id, unnest(['retail', 'network']) AS side,
                 unnest([retail_tariff, network_tariff]) AS tariff
          FROM kept_registers)
    WHERE tariff IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.label AS here, b.label AS there FROM mentions a JOIN mentions b USING (row_id)
), reach (label, reached) AS (
    SELECT here, there FROM links
    UNION
    SELECT label, there FROM reach JOIN links ON here = reached
), members AS (
    SELECT * FROM mentions
    JOIN (SELECT label, min(reached) AS family FROM reach GROUP BY ALL) USING (label)
)
SELECT DISTINCT side, tariff, family, family_tariffs, family_registers
FROM members
JOIN (SELECT family, count(DISTINCT label) AS family_tariffs,
             count(DISTINCT row_id) AS family_registers
      FROM members GROUP BY ALL) USING (family)
