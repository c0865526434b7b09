"""Helpers for inspecting Spark physical plans and execution metrics."""

from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

from pyspark.sql import DataFrame

# Operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Serialize plan capture: jobs write concurrently, and all their threads share stdout.
_EXPLAIN_LOCK = Lock()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with _EXPLAIN_LOCK, redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free DataFrame and return the output row count of its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def max_operator_output_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the largest operator output row count. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
    return max_rows


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan contains no operators known to scale poorly."""
    plan = get_physical_plan(df)
    assert [operator for operator in _UNSCALABLE_OPERATORS if operator in plan] == []
