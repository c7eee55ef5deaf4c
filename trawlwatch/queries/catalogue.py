"""Registry of all predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from trawlwatch.queries import (
    addresses,
    estimates,
    learning,
    links,
    logs,
    reports,
    runs,
    sessions,
    streams,
    traffic,
)

_QUERY_MODULES = (
    logs,
    sessions,
    runs,
    reports,
    traffic,
    addresses,
    links,
    estimates,
    learning,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
