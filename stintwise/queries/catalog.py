"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stintwise.queries import (
    cleaning,
    deliveries,
    feeds,
    merging,
    modelling,
    planning,
    preparation,
    reports,
    strategy,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        deliveries,
        merging,
        cleaning,
        preparation,
        strategy,
        reports,
        modelling,
        planning,
        feeds,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
