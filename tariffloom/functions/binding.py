"""Evaluating an expression once for use inside an array function."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    An expression that a lambda merely refers to is computed anew for every array element.
    """
    return F.get(F.transform(F.array(value), body), 0)
