"""Check that queries with reference SQL return the same results as that SQL in DuckDB."""

from __future__ import annotations
from importlib import import_module
from importlib.util import find_spec

import pytest

from holdfast.queries.catalog import all_queries
from holdfast.runtime import INLINE_CATEGORIES, INLINE_NODES, WINDOW_ROWS
from tests.comparing import assert_matches_sql


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: (query, _get_reference_sql(query))
    for name, query in all_queries().items()
    if _get_reference_sql(query)
}


def check(name: str, spark, data_dir: str) -> None:
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "describe_numeric",
        "value_counts",
        "feature_vector",
        "roc_auc",
        "drift_by_caller",
        "drift_report",
        "serve_with_model_refresh",
    ],
)
def test_large_data_strategies_match_reference_sql(name, spark, tiny, lower):
    lower(WINDOW_ROWS, 5)
    lower(INLINE_CATEGORIES, 3)
    lower(INLINE_NODES, 10)
    check(name, spark, tiny)
