"""DuckDB reference queries that specify each job's expected output.

A job's specification is the ``.sql`` file of the same name next to its code. Specifications favour
clarity over speed: they compare every row with every hour, whereas the jobs use bitsets. Tests
check that both produce the same results. Shared CTEs, such as the rule for which readings are
current, are defined in ``plans/terms``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTE_PATHS = {
    path.stem: path for path in (_PACKAGE_DIR / "plans" / "terms").glob("*.sql")
}


def load_specification(job_name: str) -> str:
    """Load a job's full reference query, which reads from views named after the source tables."""
    (path,) = _PACKAGE_DIR.rglob(f"{job_name}.sql")
    return prepend_shared_ctes(path.read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query references, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", re.sub(r"--.*", "", sql)):
            if token in _SHARED_CTE_PATHS and token not in ctes:
                cte_sql = _SHARED_CTE_PATHS[token].read_text(encoding="utf-8")
                collect_ctes(cte_sql)
                ctes[token] = f"{token} AS NOT MATERIALIZED (\n{cte_sql})"

    collect_ctes(query)
    with_clause = ",\n".join(ctes.values())
    return f"WITH {with_clause}\nSELECT * FROM (\n{query})" if ctes else query
