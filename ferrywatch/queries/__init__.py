"""Predefined queries. Each takes a SparkSession and an extract directory, and returns a DataFrame.

Queries use the default settings. Those that write data use a new directory under
``spark.checkpoint.dir``; call the underlying job directly to customize the directory or settings.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ferrywatch.queries import (
    alerting,
    builds,
    changes,
    data_quality,
    incidents,
    incremental,
    latency,
    loading,
    model,
    scorecards,
    streams,
    volume,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = [
    builds,
    loading,
    model,
    scorecards,
    incidents,
    changes,
    data_quality,
    volume,
    latency,
    alerting,
    incremental,
    streams,
]


def get_topic_queries(topic: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a topic module, keyed by name."""
    return {
        name: member
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }


def get_query_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
