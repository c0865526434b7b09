"""Arithmetic and reshaping on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffloom.functions.binding import let


def divide(vector: Column, divisor: Column | float) -> Column:
    """Cast each element to double and divide it by ``divisor``."""
    return let(
        F.lit(divisor), lambda d: F.transform(vector, lambda x: x.cast("double") / d)
    )


def reshape_to_matrix(vector: Column, num_rows: int, num_cols: int) -> Column:
    """Reshape a vector to ``num_rows`` by ``num_cols``, returning null on a length mismatch."""
    rows = (F.slice(vector, row * num_cols + 1, num_cols) for row in range(num_rows))
    return F.when(F.size(vector) == num_rows * num_cols, F.array(*rows))


def is_finite(vector: Column, length: int) -> Column:
    """Check whether the vector has ``length`` elements and none is null, NaN or infinite."""
    all_finite = F.forall(vector, lambda element: F.abs(element) < float("inf"))
    return ((F.size(vector) == length) & all_finite).eqNullSafe(True)


def distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two vectors of equal length."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def aggregate_elementwise(agg_func: str, column: str, length: int) -> Column:
    """Apply an aggregate such as 'sum' element-wise to an array column, returning an array."""
    agg_exprs = ", ".join(f"{agg_func}(`{column}`[{index}])" for index in range(length))
    return F.expr(f"array({agg_exprs})")
