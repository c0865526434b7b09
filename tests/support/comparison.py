"""Holding results against SQL that DuckDB runs over the same tables."""

import duckdb
from pyspark.sql import DataFrame

from tariffloom.sources.schemas import SCHEMAS
from tariffloom.specifications import load_specification

# Doubles are compared at single precision, since the two engines round in different orders.
_COMPARISON_CASTS = {"double": "::FLOAT", "array<double>": "::FLOAT[]"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each source table."""
    database = duckdb.connect()
    for name in SCHEMAS:
        database.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return database


def get_specification_rows(name: str, data_dir: str) -> list[tuple]:
    """The rows of the named specification."""
    with connect(data_dir) as database:
        return database.execute(load_specification(name)).fetchall()


def assert_same_rows(
    result: DataFrame, sql: str, data_dir: str, *, may_be_empty: bool = False
) -> None:
    """Assert that a result has the query's columns, and its rows just as often."""
    with connect(data_dir) as database:
        found = result.toArrow()
        database.register("found", found)
        database.execute(f"CREATE TABLE expected AS {sql}")
        assert result.columns == database.table("expected").columns

        columns = ", ".join(
            f'"{name}"{_COMPARISON_CASTS.get(kind, "")}' for name, kind in result.dtypes
        )
        for one, other in (("found", "expected"), ("expected", "found")):
            surplus = (
                f"SELECT {columns} FROM {one} EXCEPT ALL SELECT {columns} FROM {other}"
            )
            examples = database.execute(f"{surplus} LIMIT 5").fetchall()
            assert not examples, f"Rows {one} but not {other}: {examples}"
        assert (
            may_be_empty or found.num_rows
        ), "With no rows, the comparison shows nothing."
