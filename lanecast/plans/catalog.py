"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanecast.plans import (
    analysis,
    history,
    learning,
    quality,
    reports,
    risk,
    streams,
    weather,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        history,
        weather,
        risk,
        reports,
        quality,
        analysis,
        streams,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
