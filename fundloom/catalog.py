"""Registry of the queries that take only a SparkSession and a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundloom.feed import queries as feed
from fundloom.models import queries as models
from fundloom.plans import queries as plans
from fundloom.quality import queries as quality
from fundloom.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, models, quality, warehouse, feed)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
