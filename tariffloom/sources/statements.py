"""Single and batched DELETE and UPDATE statements, implemented as DataFrame transformations."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.sources.workspace import materialize


@dataclass(frozen=True, kw_only=True)
class Statement(ABC):
    """A DML statement on the rows matching ``where``. As in SQL, a null predicate does not match.

    With ``parameters``, it runs as a batch: one statement per parameter row, all in a single join.
    Each parameter set is matched to rows on the join keys in ``on``, and the statement's
    expressions may reference its other columns. Expressions must be deterministic.
    """

    where: Column
    parameters: DataFrame | None = None
    on: Sequence[str] = ()

    def __post_init__(self) -> None:
        if (self.parameters is None) == bool(self.on):
            raise ValueError(
                "A batch needs both its parameters and the columns to match them on."
            )

    def prepared(self) -> "Statement":
        """Return the statement with materialized parameters, so every pass sees the same values."""
        if self.parameters is None:
            return self
        params_df = self.parameters.dropna(subset=list(self.on)).distinct()
        return replace(self, parameters=materialize(params_df, "parameters"))

    def selected(self, df: DataFrame) -> DataFrame:
        """Return each affected row once, even if multiple parameter sets match it."""
        return (
            df.where(self.where)
            if self.parameters is None
            else self._join(df, "left_semi")
        )

    @abstractmethod
    def applied(self, df: DataFrame) -> DataFrame:
        """Return the result of applying the statement to ``df``."""

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        aliases = {key: f"_parameter_{key}" for key in self.on}
        params_df = self.parameters.withColumnsRenamed(aliases).withColumn(
            "_selected", F.lit(True)
        )
        join_conditions = (F.col(key) == F.col(alias) for key, alias in aliases.items())
        return df.join(params_df, reduce(and_, join_conditions, self.where), how)


class Delete(Statement):
    """Deletes the matching rows."""

    def applied(self, df: DataFrame) -> DataFrame:
        if self.parameters is None:
            return df.where(~self.where.eqNullSafe(True))
        return self._join(df, "left_anti")


@dataclass(frozen=True)
class Update(Statement):
    """Sets columns of matching rows to ``values``, all evaluated against the original row."""

    values: Mapping[str, Column]

    def prepared(self) -> "Statement":
        """Prepare the statement, rejecting duplicate keys that would make it order-dependent."""
        statement = super().prepared()
        if self.on:
            key_counts_df = statement.parameters.groupBy(*self.on).agg(
                F.count("*").alias("_sets")
            )
            if duplicate_key := key_counts_df.where("_sets > 1").drop("_sets").first():
                raise ValueError(
                    f"Different parameter sets would update {duplicate_key.asDict()}."
                )
        return statement

    def applied(self, df: DataFrame) -> DataFrame:
        if self.parameters is None:
            flagged_df = df.withColumn("_selected", self.where)
        else:
            flagged_df = self._join(df, "left")
        exprs = {
            name: value.cast(df.schema[name].dataType)
            for name, value in self.values.items()
        }
        is_selected = F.col("_selected")
        updates = {
            name: F.when(is_selected, exprs[name]).otherwise(F.col(name))
            for name in exprs
        }
        return flagged_df.withColumns(updates).select(*df.columns)
