"""Catalog of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barsmith.plans.analytics import queries as analytics
from barsmith.plans.live import queries as live
from barsmith.plans.store import queries as store
from barsmith.plans.topic import queries as topic


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (topic, store, analytics, live)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
