"""Shared building blocks for the DuckDB reference SQL.

Each function returns a SQL expression or a complete SELECT for use as a subquery. The SQL is
written for readability, runs on a single machine, and shares no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from holdfast.datasets import DATASETS, Dataset, Field


def union(queries: Iterable[str]) -> str:
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


def per_dataset(build_sql: Callable[[Dataset], str]) -> str:
    return union(
        f"SELECT {d.number}::BIGINT AS dataset, * FROM ({build_sql(d)})"
        for d in DATASETS
    )


def names(columns: Iterable[str]) -> str:
    return f"SELECT unnest({list(columns)}) AS column_name"


def nan_to_null(column: str) -> str:
    """Replace NaN with null by string match; DuckDB's `isnan` may use file stats that omit NaN."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def customers(dataset: Dataset) -> str:
    """Select a dataset's customer table, replacing NaN with null."""
    replacements = ", ".join(
        f"{nan_to_null(c)} AS {c}" for c in dataset.continuous_features
    )
    return f"SELECT * REPLACE ({replacements}) FROM {dataset.name}_customers"


def label(dataset: Dataset) -> str:
    retained, churned = (
        ("'No'", "'Yes'") if dataset.field(dataset.label).is_text else (0, 1)
    )
    return f"(CASE churn WHEN {retained} THEN 0 WHEN {churned} THEN 1 END)::BIGINT"


def text_features_not_null(dataset: Dataset) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in dataset.text_features)


def unpivot(
    source: str, dataset: Dataset, columns: Iterable[str], keep: str = ""
) -> str:
    """Unpivot `columns` to one row per value, as numeric `x` (null for text) and string `item`."""
    text_columns = {field.column for field in dataset.fields if field.is_text}
    structs = ", ".join(
        f"{{column_name: '{c}', x: {'NULL' if c in text_columns else c}::DOUBLE, item: {c}::VARCHAR}}"
        for c in columns
    )
    return f"SELECT {keep} unnest([{structs}], recursive := true) FROM ({source})"


SUMMARY = """count(item) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value"""


def correlation(a: str, b: str) -> str:
    not_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    has_variance = " AND ".join(
        f"count(DISTINCT {c}) {not_null_filter} > 1" for c in (a, b)
    )
    return f"CASE WHEN {has_variance} THEN corr({a}, {b}) END"


def filled(column: str) -> str:
    return f"coalesce({column}, median({column}::DOUBLE) OVER ())"


def coded(column: str) -> str:
    rank = f"dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1"
    return f"if({column} IS NULL, NULL, {rank})::DOUBLE"


def encoded(source: str, dataset: Dataset) -> str:
    """Apply median imputation and ordinal encoding to `source`, fitting both on the same rows."""
    columns = (
        f"{(coded if field.is_text else filled)(field.column)} AS {field.column}"
        for field in dataset.feature_fields
    )
    return f"SELECT * REPLACE ({', '.join(columns)}) FROM ({source})"


def is_inlier(column: str) -> str:
    low, high = (
        f"quantile_cont({column}, {quantile}) OVER ()" for quantile in (0.05, 0.95)
    )
    margin = f"1.5 * ({high} - {low})"
    return f"coalesce({column} BETWEEN {low} - {margin} AND {high} + {margin}, false)"


def bin_index(bins: int) -> str:
    return f"if(hi = lo, 0, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1}))"


def bin_edges(bins: int) -> str:
    return (
        f"lo + bin_no * (hi - lo) / {bins} AS lower_edge,"
        f" lo + (bin_no + 1) * (hi - lo) / {bins} AS upper_edge"
    )


IS_OBJECT = "coalesce(json_type(try_cast(payload AS JSON)) = 'OBJECT', false)"


def json_members(table: str) -> str:
    """Select the JSON type (`kind`) and value (`text`) of each top-level `key` per payload."""
    return f"""
        SELECT payload, key, arg_max(type, id) AS kind, arg_max_null(value ->> '$', id) AS text
        FROM (SELECT DISTINCT payload, try_cast(payload AS JSON) AS body FROM {table}
              WHERE {IS_OBJECT}), json_each(body)
        GROUP BY ALL"""


def with_fields(table: str, fields: Iterable[Field]) -> str:
    """Parse the JSON payloads in `table`, adding a typed column for each field."""
    json_types = {"string": "'VARCHAR'", "bigint": "'BIGINT', 'UBIGINT'"}
    json_types["double"] = json_types["bigint"] + ", 'DOUBLE'"
    field_exprs = ", ".join(
        f"max(try_cast(text AS {f.type})) FILTER (key = '{f.name}' AND kind IN ({json_types[f.type]}))"
        f" AS {f.column}"
        for f in fields
    )
    parsed = (
        f"SELECT payload, {field_exprs} FROM ({json_members(table)}) GROUP BY payload"
    )
    return f"SELECT * FROM {table} LEFT JOIN ({parsed}) USING (payload)"


def entries(dataset: Dataset) -> str:
    """Select a dataset's prediction log entries, with payloads parsed into customer columns."""
    parsed = with_fields("prediction_log", dataset.fields)
    return (
        f"SELECT * EXCLUDE (dataset) FROM ({parsed}) WHERE dataset = {dataset.number}"
    )


CURRENT_VERSIONS = "SELECT max(model_version) FROM model_versions GROUP BY dataset"


def probabilities(vectors: str) -> str:
    """Compute `probability` and `predicted` for each distinct (`model_version`, `vector`) pair."""
    return f"""
        WITH RECURSIVE walk AS (
            SELECT vector, n.* FROM (SELECT DISTINCT model_version, vector FROM {vectors})
            JOIN model_nodes n USING (model_version)
            WHERE node_no = 0 AND list_count(vector) = len(vector)
            UNION ALL
            SELECT vector, n.* FROM walk w JOIN model_nodes n
            ON n.model_version = w.model_version AND n.tree_no = w.tree_no
            AND n.node_no = if(vector[w.feature_no + 1] <= w.threshold, w.left_no, w.right_no)
        )
        SELECT model_version, vector,
               if(classifier = 'boosted_trees', 1 / (1 + exp(-sum(leaf_value))), avg(leaf_value))
                   AS probability,
               (probability > 0.5)::BIGINT AS predicted
        FROM walk JOIN model_versions USING (model_version) WHERE feature_no < 0
        GROUP BY model_version, vector, classifier"""


def scored(source: str, dataset: Dataset, versions: str = CURRENT_VERSIONS) -> str:
    """Score `source`, returning one row per input row and selected model version of `dataset`."""
    feature_exprs = ", ".join(
        (
            f"list_position(lists[{i}], {field.column}) - 1"
            if field.is_text
            else f"coalesce({field.column}, fills[{i}])"
        )
        for i, field in enumerate(dataset.feature_fields, start=1)
    )
    return f"""
        WITH encoders AS (
            SELECT model_version, dataset AS owner, list(fill_value ORDER BY feature_no) AS fills,
                   list(categories ORDER BY feature_no) AS lists
            FROM model_features JOIN model_versions USING (model_version)
            WHERE model_version IN ({versions}) GROUP BY ALL
        ), vectors AS MATERIALIZED (
            SELECT * EXCLUDE (owner, fills, lists), [{feature_exprs}] AS vector
            FROM (SELECT *, {dataset.number} AS owner FROM ({source})) JOIN encoders USING (owner)
        )
        SELECT * FROM vectors
        LEFT JOIN ({probabilities("vectors")}) USING (model_version, vector)"""
