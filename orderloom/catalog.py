"""Registry of built-in queries: functions that take a session and a source tables folder and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("plans", "reports", "quality", "analytics", "streaming", "models")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"orderloom.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
