"""Query registry, used by the CLI and schedulers to look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from clipdex.plans import archive, detections, estimates, learning, lines, search, words

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (lines, archive, search, detections, words, estimates, learning)


def named_queries() -> dict[str, Query]:
    """Collect this package's public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function)["return"] is DataFrame
    }


def describe_query(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
