"""Registry for looking up built-in queries and their equivalent SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import (
    affinity,
    audience,
    dashboard,
    events,
    lake,
    learning,
    playback,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    events,
    lake,
    streams,
    dashboard,
    trends,
    playback,
    audience,
    affinity,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the SQL equivalent of ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
