WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.contract AS here, b.contract AS there
    FROM kept_registers a JOIN kept_registers b USING (nmi)
), reach (contract, reached) AS (
    SELECT here, there FROM links
    UNION
    SELECT contract, there FROM reach JOIN links ON here = reached
), members AS (
    SELECT contract, min(reached) AS group_contract FROM reach GROUP BY ALL
)
SELECT contract, group_contract, contracts, sites, registers
FROM members
JOIN (
    SELECT group_contract, count(DISTINCT contract) AS contracts, count(DISTINCT nmi) AS sites,
           count(*) AS registers
    FROM members JOIN kept_registers USING (contract) GROUP BY ALL
) USING (group_contract)
