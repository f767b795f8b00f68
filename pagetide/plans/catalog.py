"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import (
    archive,
    estimates,
    history,
    learning,
    pages,
    projects,
    requests,
    text,
    titles,
    trends,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    archive,
    titles,
    views,
    text,
    trends,
    projects,
    pages,
    requests,
    history,
    estimates,
    learning,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
