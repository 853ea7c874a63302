"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("bridges", "ledger", "plans", "reports", "graphs", "streaming", "models")


def queries(*packages: str) -> dict[str, Query]:
    """Return the public functions in each package's `queries` module (default: all packages)."""
    modules = [
        import_module(f"bridgeflow.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
