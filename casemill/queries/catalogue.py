"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casemill.queries import (
    analytics,
    cleaning,
    identities,
    jobs,
    loading,
    predictions,
    quality,
    reports,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            loading,
            cleaning,
            quality,
            reports,
            upkeep,
            identities,
            analytics,
            streams,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
