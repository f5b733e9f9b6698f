import duckdb
import pytest

from holdfast.llm import queries, queries_sql
from holdfast.sources.tables import table_path
from tests.comparing import assert_same_rows, to_rows


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicates", "url_verdicts"]
)
def test_query_matches_reference_sql(name, spark, tiny):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(table_path(tiny, table)).create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, tiny).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_rows(actual), to_rows(expected))
