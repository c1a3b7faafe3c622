"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import files, inventory, monitoring, search, streams, tabular, teams

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (files, inventory, monitoring, search, streams, tabular, teams)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in MODULES
        for name, query in get_module_queries(module).items()
    }
