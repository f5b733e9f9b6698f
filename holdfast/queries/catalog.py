"""Catalog of the built-in queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries import (
    cleaning,
    exploration,
    ingestion,
    monitoring,
    sampling,
    scoring,
    serving,
    tracking,
    training,
)

_MODULES = (
    *(ingestion, cleaning, exploration, sampling),
    *(training, tracking, scoring, serving, monitoring),
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
