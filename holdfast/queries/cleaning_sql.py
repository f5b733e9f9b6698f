"""DuckDB reference SQL for `holdfast.queries.cleaning`."""

from holdfast.datasets import SHOP, TELCO, Dataset
from holdfast.queries.common_sql import (
    unpivot,
    customers,
    encoded,
    filled,
    is_inlier,
    label,
    names,
    per_dataset,
    text_features_not_null,
    union,
)
from holdfast.queries.ingestion_sql import CSV_SCAN

_NUMERIC_VALUES = per_dataset(
    lambda d: union(
        [unpivot(customers(d), d, d.numeric_features), names(d.numeric_features)]
    )
)


def _training_table_sql(source: str, dataset: Dataset) -> str:
    impute_exprs = ", ".join(
        f"{filled(column)} AS {column}" for column in dataset.numeric_features
    )
    inliers = f"""
        SELECT * FROM (
            SELECT * REPLACE ({impute_exprs}, {label(dataset)} AS churn) FROM ({source})
            WHERE {label(dataset)} IS NOT NULL AND {text_features_not_null(dataset)}
        ) QUALIFY {is_inlier("tenure")}"""
    columns = (column for column in dataset.columns if column != "updated_at")
    return f"SELECT {', '.join(columns)} FROM ({encoded(inliers, dataset)})"


PREPARE_TELCO_DATASET = _training_table_sql(CSV_SCAN, TELCO)

PREPROCESS = _training_table_sql(customers(SHOP), SHOP)

LABEL_TO_BINARY = f"""
    SELECT updated_at, customer_id, churn AS churn_text, {label(TELCO)} AS churn,
           {label(TELCO)} IS NOT NULL AS is_valid
    FROM telco_customers"""

_IMPUTED_FLAGS = [
    f"({c} IS NULL AND count({c}) OVER () > 0)::INT" for c in SHOP.numeric_features
]

MEDIAN_IMPUTE = f"""
    SELECT customer_id, {", ".join(f"{filled(c)} AS {c}" for c in SHOP.numeric_features)},
           {" + ".join(_IMPUTED_FLAGS)} AS n_filled
    FROM ({customers(SHOP)})"""

IQR_BOUNDS = union(
    f"""SELECT dataset, column_name, {percent} AS low_percent, count(x) AS n,
               quantile_cont(x, {percent / 100}) AS lo,
               quantile_cont(x, {(100 - percent) / 100}) AS hi,
               lo - 1.5 * (hi - lo) AS lower_bound, hi + 1.5 * (hi - lo) AS upper_bound
        FROM ({_NUMERIC_VALUES}) GROUP BY 1, 2""" for percent in (25, 5)
)

SIGMA_BOUNDS = f"""
    WITH numbers AS ({_NUMERIC_VALUES}), bounds AS (
        SELECT dataset, column_name, count(x) AS n, favg(x) AS mean, stddev_samp(x) AS std,
               mean - 6 * std AS lower_bound, mean + 6 * std AS upper_bound
        FROM numbers GROUP BY 1, 2
    )
    SELECT bounds.*, count(*) FILTER (x < lower_bound OR x > upper_bound) AS n_outside
    FROM bounds JOIN numbers USING (dataset, column_name) GROUP BY ALL"""

OUTLIER_FILTER = f"""
    SELECT * FROM (
        SELECT customer_id, churn, {filled("tenure")} AS tenure, tenure IS NULL AS was_filled
        FROM ({customers(SHOP)})
    ) QUALIFY {is_inlier("tenure")}"""

ROW_RETENTION = per_dataset(lambda d: f"""
        WITH checked AS (
            SELECT tenure, {label(d)} IS NOT NULL AS has_label, {text_features_not_null(d)} AS has_text
            FROM ({customers(d)})
        ), fenced AS (
            SELECT {is_inlier("x")} AS is_kept
            FROM (SELECT {filled("tenure")} AS x FROM checked WHERE has_label AND has_text)
        )
        SELECT count(*) AS n_rows, count(*) FILTER (NOT has_label) AS n_bad_label,
               count(*) FILTER (has_label AND NOT has_text) AS n_null_text,
               (SELECT count(*) FROM fenced WHERE NOT is_kept) AS n_outlier,
               (SELECT count(*) FROM fenced WHERE is_kept) AS n_kept,
               100 * (SELECT count(*) FROM fenced WHERE is_kept) / nullif(n_rows, 0) AS percent_kept
        FROM checked""")

ORDINAL_FIT = f"""
    SELECT DISTINCT dataset, column_name, item AS category,
           dense_rank() OVER (PARTITION BY dataset, column_name ORDER BY item) - 1 AS code
    FROM ({per_dataset(lambda d: unpivot(customers(d), d, d.text_features))})
    WHERE item IS NOT NULL"""

_CODES = {
    column: f"""list_position((
        SELECT arg_max(categories, model_version)
        FROM model_features JOIN model_versions USING (model_version)
        WHERE dataset = 2 AND column_name = '{column}'), {column})::DOUBLE - 1"""
    for column in TELCO.text_features
}

ORDINAL_APPLY = f"""
    SELECT *, concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in _CODES)})
                  AS unknown_columns
    FROM (SELECT updated_at, customer_id, {", ".join(f"{v} AS {c}" for c, v in _CODES.items())}
          FROM telco_customers)"""

FEATURE_VECTOR = f"""
    SELECT customer_id, {label(SHOP)} AS churn, [{", ".join(SHOP.features)}] AS features
    FROM ({encoded(f"{customers(SHOP)} WHERE {text_features_not_null(SHOP)}", SHOP)})"""
