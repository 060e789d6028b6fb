"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    content,
    learning,
    live,
    opinions,
    preparation,
    quality,
    recommendations,
    reporting,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    preparation,
    reporting,
    opinions,
    content,
    recommendations,
    quality,
    learning,
    live,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
