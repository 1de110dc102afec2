"""Helpers that evaluate an expensive expression once, however often it is referenced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding the value to a variable instead of inlining it at each use."""
    return transform(array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block predicate pushdown on the resulting column.

    When Spark pushes a filter through a projection, it duplicates the expression in the filter.
    """
    return explode(array(value))
