"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assayline.plans import (
    analytics,
    bronze,
    gold,
    live,
    models,
    monitoring,
    quality,
    quarantine,
    silver,
)

_QUERY_MODULES = (
    bronze,
    silver,
    quarantine,
    quality,
    gold,
    monitoring,
    analytics,
    live,
    models,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
