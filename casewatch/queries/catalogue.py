"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casewatch.queries import (
    backlog,
    cases,
    deadlines,
    flow,
    messages,
    models,
    reconciliation,
    reminders,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]
_QUERY_MODULES = (
    cases,
    reminders,
    tables,
    messages,
    deadlines,
    reconciliation,
    backlog,
    flow,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
