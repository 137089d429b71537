"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.plans import (
    evaluation,
    exploration,
    features,
    ingestion,
    preparation,
    scoring,
    streams,
    training,
)

_QUERY_MODULES = (
    ingestion,
    features,
    preparation,
    training,
    scoring,
    evaluation,
    exploration,
    streams,
)


def get_query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
