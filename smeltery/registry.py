"""Registry of all queries, keyed by name.

A query is a function that takes `(spark, data_dir)`, runs one job over an extract directory and
returns the result as a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERY_MODULES = (
    "smeltery.loads.queries",
    "smeltery.quality.queries",
    "smeltery.identity.queries",
    "smeltery.incremental.queries",
    "smeltery.reports.queries",
    "smeltery.streaming.queries",
    "smeltery.models.queries",
    "smeltery.worksheets.scalars",
    "smeltery.worksheets.cleansing",
    "smeltery.worksheets.selection",
    "smeltery.worksheets.combining",
    "smeltery.worksheets.inspection",
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
