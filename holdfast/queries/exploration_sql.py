"""DuckDB SQL for the results of `holdfast.queries.exploration`."""

from collections.abc import Callable

from holdfast.datasets import DATASETS, SHOP, TELCO, Dataset, Field
from holdfast.queries.common_sql import (
    SUMMARY,
    bin_edges,
    bin_index,
    unpivot,
    correlation,
    customers,
    encoded,
    entries,
    label,
    names,
    per_dataset,
    union,
)


def _labelled_customers(dataset: Dataset) -> str:
    return f"""SELECT * REPLACE ({label(dataset)} AS churn) FROM ({customers(dataset)})
               WHERE {label(dataset)} IS NOT NULL"""


def _unpivot_matching_columns(predicate: Callable[[Field], bool]) -> str:
    """Build SQL to unpivot the matching columns of both datasets, plus one null row per column."""

    def build_query(dataset: Dataset) -> str:
        columns = [field.column for field in dataset.fields if predicate(field)]
        return union([unpivot(customers(dataset), dataset, columns), names(columns)])

    return per_dataset(build_query)


def _correlated_features(dataset: Dataset) -> str:
    return f"""
        SELECT column_name, {correlation("x", "churn")} AS correlation
        FROM ({unpivot(_labelled_customers(dataset), dataset, dataset.numeric_features, "churn,")})
        GROUP BY 1 HAVING abs(correlation) > 0.05"""


def _class_comparison(dataset: Dataset) -> str:
    return f"""
        SELECT column_name, churn, correlation, {SUMMARY}
        FROM ({unpivot(_labelled_customers(dataset), dataset, dataset.numeric_features, "churn,")})
        JOIN ({_correlated_features(dataset)}) USING (column_name) GROUP BY 1, 2, 3"""


EXPLORE_CUSTOMERS = _class_comparison(SHOP)

DESCRIBE_BY_CLASS = _class_comparison(TELCO)

CORRELATED_FEATURES = per_dataset(_correlated_features)

TABLE_INFO = per_dataset(
    lambda d: union(
        f"""SELECT '{f.column}' AS column_name, {position} AS column_no, '{f.type}' AS data_type,
                   if(data_type = 'string', 'categorical', 'numeric') AS kind,
                   count(*) AS n_rows, count({f.column}) AS n_present
            FROM ({customers(d)})"""
        for position, f in enumerate(d.fields, start=1)
    )
)

KEY_UNIQUENESS = union(
    f"""SELECT '{d.name}_{kind}' AS source_name, count(*) AS n_rows,
               count(*) - count(customer_id) AS n_without_id, count(DISTINCT customer_id) AS n_ids,
               count(DISTINCT customer_id) FILTER (n > 1) AS n_repeated_ids,
               coalesce(max(n), 0) AS max_rows_per_id
        FROM (SELECT customer_id, count(customer_id) OVER (PARTITION BY customer_id) AS n
              FROM ({source(d)}))"""
    for d in DATASETS
    for kind, source in (("customers", customers), ("entries", entries))
)

MISSING_REPORT = f"""
    SELECT dataset, column_name, n_rows - n_present AS n_miss,
           round_even(10000 * n_miss / n_rows, 0) / 100 AS ratio,
           row_number() OVER (PARTITION BY dataset ORDER BY n_miss DESC, column_name)::INT AS place
    FROM ({TABLE_INFO}) WHERE n_miss > 0"""

MISSING_MAP = f"""
    SELECT customer_id - (customer_id % 500 + 500) % 500 AS range_start, column_name,
           count(*) AS n_rows, count(*) - count(item) AS n_miss, n_miss / n_rows AS share
    FROM ({unpivot(customers(SHOP), SHOP, [SHOP.label, *SHOP.features], "customer_id,")})
    GROUP BY 1, 2"""

DESCRIBE_NUMERIC = f"""
    SELECT dataset, column_name, {SUMMARY}
    FROM ({_unpivot_matching_columns(lambda f: not f.is_text and f.column not in TELCO.identifiers)})
    GROUP BY 1, 2"""

DESCRIBE_CATEGORICAL = f"""
    SELECT dataset, column_name, sum(times)::BIGINT AS n, count(item) AS n_distinct,
           first(item ORDER BY times DESC, item) AS top_value, max(times) AS top_count
    FROM (SELECT dataset, column_name, item, count(item) AS times
          FROM ({_unpivot_matching_columns(lambda f: f.is_text)}) GROUP BY ALL)
    GROUP BY 1, 2"""

VALUE_COUNTS = f"""
    SELECT dataset, column_name, item AS category, count(*) AS n,
           row_number() OVER (PARTITION BY dataset, column_name ORDER BY n DESC, item) AS place
    FROM ({_unpivot_matching_columns(lambda f: f.is_text and f.column != "churn")})
    WHERE item IS NOT NULL GROUP BY 1, 2, 3"""

CLASS_BALANCE = per_dataset(
    lambda d: f"""
        SELECT code AS churn, count(churn) AS n, 100 * n / nullif(sum(n) OVER (), 0) AS percentage
        FROM range(2) classes(code) LEFT JOIN ({_labelled_customers(d)}) ON code = churn GROUP BY code"""
)

LOW_CARDINALITY_NUMERIC = f"""
    SELECT dataset, column_name, count(DISTINCT x) AS n_distinct
    FROM ({_unpivot_matching_columns(lambda f: not f.is_text and f.column != "customer_id")})
    GROUP BY 1, 2 HAVING n_distinct < 10"""

_RAW_AND_ENCODED = union(
    f"""SELECT '{f.column}' AS column_name,
               {"NULL" if f.is_text else f"(SELECT {correlation(f.column, 'churn')} FROM raw)"}
                   ::DOUBLE AS r_raw,
               (SELECT {correlation(f.column, "churn")} FROM numeric) AS r_encoded"""
    for f in SHOP.feature_fields
)

TARGET_CORRELATION = f"""
    WITH raw AS ({_labelled_customers(SHOP)}), numeric AS ({encoded("FROM raw", SHOP)})
    SELECT *, coalesce(abs(r_raw) > 0.05, false) AS correlated FROM ({_RAW_AND_ENCODED})"""

_NUMERIC = [SHOP.label, *SHOP.numeric_features]
_WITH_BLANK_ROW = union([customers(SHOP), "SELECT NULL AS customer_id"])

CORRELATION_MATRIX = f"""
    WITH numbers AS ({unpivot(_WITH_BLANK_ROW, SHOP, _NUMERIC, "customer_id,")})
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
           {correlation("a.x", "b.x")} AS r
    FROM numbers a JOIN numbers b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
    GROUP BY 1, 2"""

COLUMN_DISTRIBUTIONS = f"""
    WITH moderate AS (
        SELECT *, min(x) OVER own AS lo, max(x) OVER own AS hi
        FROM ({unpivot(customers(SHOP), SHOP, [SHOP.label, *SHOP.features])}) WHERE item IS NOT NULL
        WINDOW own AS (PARTITION BY column_name)
        QUALIFY if(x IS NULL, count(DISTINCT item) OVER own, count(DISTINCT x) OVER own)
                BETWEEN 2 AND 999
    ), bins AS (
        SELECT *, unnest(range(10)) AS bin_no
        FROM (SELECT DISTINCT column_name, lo, hi FROM moderate WHERE x IS NOT NULL)
    )
    SELECT column_name, bin_no::VARCHAR AS bucket, {bin_edges(10)}, count(x) AS n
    FROM bins LEFT JOIN (SELECT column_name, x, {bin_index(10)} AS bin_no FROM moderate)
    USING (column_name, bin_no) GROUP BY ALL
    UNION ALL
    SELECT column_name, item, NULL, NULL, count(*) FROM moderate WHERE x IS NULL GROUP BY 1, 2"""

_TENURES = f"SELECT churn, tenure AS x FROM ({_labelled_customers(SHOP)}) WHERE tenure IS NOT NULL"

HISTOGRAM_BY_CLASS = union(
    f"""WITH ranged AS (SELECT *, min(x) OVER ({window}) AS lo, max(x) OVER ({window}) AS hi
                        FROM ({_TENURES}))
        SELECT '{kind}' AS range_kind, churn, bin_no::INT AS bin_no, {bin_edges(30)}, count(x) AS n
        FROM (SELECT *, unnest(range(30)) AS bin_no
              FROM (SELECT DISTINCT churn, lo, hi FROM ranged))
        LEFT JOIN (SELECT churn, x, {bin_index(30)} AS bin_no FROM ranged) USING (churn, bin_no)
        GROUP BY ALL"""
    for kind, window in (("shared", ""), ("own", "PARTITION BY churn"))
)

DENSITY_BY_CLASS = f"""
    WITH tenures AS (SELECT churn, x AS tenure FROM ({_TENURES})), classes AS (
        SELECT churn, stddev_samp(tenure) * pow(count(*), -0.2) AS bandwidth,
               min(min(tenure)) OVER () AS lo, max(max(tenure)) OVER () AS hi,
               count(DISTINCT tenure) AS n_distinct
        FROM tenures GROUP BY 1
    ), curves AS (
        SELECT churn, point_no::INT AS point_no, lo + point_no * (hi - lo) / 199 AS x, bandwidth,
               avg(exp(-pow((lo + point_no * (hi - lo) / 199 - tenure) / bandwidth, 2) / 2))
                   / (bandwidth * sqrt(2 * pi())) AS density
        FROM (SELECT *, unnest(range(200)) AS point_no FROM classes WHERE n_distinct > 1)
        JOIN tenures USING (churn) GROUP BY 1, 2, 3, 4
    )
    SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves"""
