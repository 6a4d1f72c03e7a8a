"""Predefined queries. Each takes a SparkSession and a table directory and returns a DataFrame.

A query runs one job against the tables described in ``dataset``. If the job writes output, the
query directs it to scratch storage and returns the written data.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = "records sheets reports search workbooks incremental streams quality insights learned"


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{name}") for name in _QUERY_MODULES.split()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
