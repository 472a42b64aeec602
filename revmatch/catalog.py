"""Discover query entry points: functions that take a Spark session and a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SUBPACKAGES = (
    "sources",
    "models",
    "quality",
    "analysis",
    "audit",
    "plans",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every subpackage's `queries` module, keyed by name."""
    modules = [
        import_module(f"revmatch.{subpackage}.queries") for subpackage in _SUBPACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
