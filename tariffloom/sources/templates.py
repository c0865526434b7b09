"""Parameterized SQL query templates loaded from files."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Value = str | int | Decimal | date | datetime

# Also matches string literals, quoted identifiers, comments and casts, so that a ':' inside them
# is not mistaken for a placeholder.
_PLACEHOLDER = re.compile(
    r"""'[^']*'|"[^"]*"|--[^\n]*|/\*.*?\*/|::|:(?P<name>\w+)""", re.DOTALL
)


@dataclass(frozen=True)
class QueryTemplate:
    """A SQL query with ``:name`` parameter placeholders."""

    text: str

    @classmethod
    def from_file(cls, path: str | Path) -> "QueryTemplate":
        """Load the query from a UTF-8 text file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def run(
        self, spark: SparkSession, parameters: Mapping[str, Value], **tables: DataFrame
    ) -> DataFrame:
        """Run the query on Spark, resolving each ``{name}`` to a DataFrame in ``tables``.

        Parameters are bound as typed values and never interpolated into the SQL text.
        """
        return spark.sql(self.text, dict(parameters), **tables)

    def for_database(self, parameters: Mapping[str, Value]) -> str:
        """Render the query with inlined literals, since Spark cannot bind parameters over JDBC."""

        def substitute_placeholder(match: re.Match) -> str:
            return (
                _to_jdbc_literal(parameters[match["name"]])
                if match["name"]
                else match[0]
            )

        return _PLACEHOLDER.sub(substitute_placeholder, self.text)


def _to_jdbc_literal(value: Value) -> str:
    """Format a value as a SQL literal, using portable JDBC escapes for dates and timestamps."""
    if isinstance(value, datetime):
        return f"{{ts '{value:%Y-%m-%d %H:%M:%S.%f}'}}"
    if isinstance(value, date):
        return f"{{d '{value}'}}"
    if isinstance(value, int | Decimal):
        return f"({value})"
    if "\\" in value:
        raise ValueError(
            "Databases disagree on backslashes, so one cannot be quoted safely."
        )
    return "'" + value.replace("'", "''") + "'"
