"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderstow.queries import (
    benchmarks,
    changes,
    history,
    landed,
    profiles,
    sales,
    scans,
    storage,
    synthetic,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Find every public function in the query modules that returns a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            sales,
            scans,
            profiles,
            storage,
            synthetic,
            benchmarks,
            landed,
            changes,
            history,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
