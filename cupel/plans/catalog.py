"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cupel.plans import fleet, history, insights, load, quality, steps, storage, streams

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (load, storage, quality, history, insights, fleet, streams, steps)


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take `(spark, folder)`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
