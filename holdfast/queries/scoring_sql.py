"""DuckDB SQL for the results of `holdfast.queries.scoring`."""

from holdfast.datasets import SHOP, TELCO
from holdfast.queries.common_sql import (
    CURRENT_VERSIONS,
    customers,
    entries,
    label,
    per_dataset,
    scored,
)
from holdfast.queries.ingestion_sql import CSV_SCAN

_ACCURACIES = """avg((actual = predicted)::INT) AS accuracy,
    list_avg([avg(predicted) FILTER (actual = 1), avg(1 - predicted) FILTER (actual = 0)])
        AS balanced_accuracy"""

_LOGGED_PREDICTIONS = per_dataset(
    lambda d: f"""SELECT logged_at, caller_id, {label(d)} AS actual, prediction AS predicted
                  FROM ({entries(d)}) WHERE actual IS NOT NULL"""
)


def _predictions_by_version(versions_sql: str) -> str:
    """Build SQL to select every customer's label and prediction for each given model version."""
    predictions_sql = per_dataset(
        lambda d: f"""SELECT model_version, customer_id, {label(d)} AS actual,
                             probability, predicted
                      FROM ({scored(customers(d), d, versions_sql)})"""
    )
    return f"""SELECT * FROM model_versions LEFT JOIN ({predictions_sql}) USING (dataset, model_version)
               WHERE model_version IN ({versions_sql})"""


BATCH_SCORE = f"""
    SELECT customer_id, model_version, probability, predicted AS prediction
    FROM ({scored(customers(SHOP), SHOP)})"""

_LATEST_RECORDS = f"""
    SELECT * FROM ({CSV_SCAN}) WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in TELCO.columns)}
    ) = 1"""

REFRESH_CUSTOMER_SCORES = f"""
    SELECT customer_id, updated_at, model_version, probability, predicted AS prediction
    FROM ({scored(_LATEST_RECORDS, TELCO)})"""

EVALUATE_SAVED_MODEL = f"""
    SELECT dataset, model_version, count(customer_id) AS n_rows,
           count(actual + predicted) AS n_evaluated,
           count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
           count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
           count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
           count(*) FILTER (actual = 0 AND predicted = 0) AS tn, {_ACCURACIES}
    FROM ({_predictions_by_version(CURRENT_VERSIONS)}) GROUP BY 1, 2"""

COMPARE_MODEL_VERSIONS = f"""
    SELECT *, row_number() OVER (
               PARTITION BY dataset ORDER BY accuracy DESC NULLS LAST, model_version DESC
           )::INT AS place
    FROM (SELECT model_version, dataset, classifier, count(actual + predicted) AS n_evaluated,
                 {_ACCURACIES}
          FROM ({_predictions_by_version("SELECT model_version FROM model_versions")}) GROUP BY 1, 2, 3)"""

ROC_AUC = f"""
    WITH ranked AS (
        SELECT model_version, actual,
               rank() OVER (PARTITION BY model_version ORDER BY probability)
                   + (count(*) OVER (PARTITION BY model_version, probability) - 1) / 2 AS midrank
        FROM ({_predictions_by_version(CURRENT_VERSIONS)}) WHERE actual + predicted IS NOT NULL
    )
    SELECT dataset, model_version, count(*) FILTER (actual = 1) AS n_positive,
           count(*) FILTER (actual = 0) AS n_negative,
           (sum(midrank * actual) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM model_versions LEFT JOIN ranked USING (model_version)
    WHERE model_version IN ({CURRENT_VERSIONS}) GROUP BY 1, 2"""

RESCORE_LOG = f"""
    SELECT log_id, dataset, model_version, prediction AS old_prediction,
           predicted AS new_prediction, prediction <> predicted AS changed
    FROM ({per_dataset(lambda d: scored(entries(d), d))})"""

CONFUSION_MATRIX = f"""
    SELECT dataset, actual, predicted, count(logged_at) AS n
    FROM (SELECT cell // 4 + 1 AS dataset, cell // 2 % 2 AS actual, cell % 2 AS predicted
          FROM range(8) cells(cell))
    LEFT JOIN ({_LOGGED_PREDICTIONS}) USING (dataset, actual, predicted) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT dataset, code::VARCHAR AS class_name,
               coalesce(avg((actual = code)::INT) FILTER (predicted = code), 0) AS precision_score,
               coalesce(avg((predicted = code)::INT) FILTER (actual = code), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score
                        / nullif(precision_score + recall_score, 0), 0) AS f1_score,
               count(*) FILTER (actual = code) AS support
        FROM (SELECT *, unnest([0, 1]) AS code FROM ({_LOGGED_PREDICTIONS})) GROUP BY dataset, code
    )
    SELECT * FROM classes
    UNION ALL
    SELECT dataset, 'macro', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes GROUP BY 1
    UNION ALL
    SELECT dataset, 'weighted', sum(COLUMNS('_score') * support) / sum(support),
           sum(support)::BIGINT
    FROM classes GROUP BY 1"""

LOG_ACCURACY = f"SELECT dataset, count(*) AS n_labelled, {_ACCURACIES} FROM ({_LOGGED_PREDICTIONS}) GROUP BY 1"

DAILY_ACCURACY = f"""
    SELECT dataset, logged_at::DATE AS log_day, count(*) AS n_labelled, {_ACCURACIES}
    FROM ({_LOGGED_PREDICTIONS}) GROUP BY 1, 2"""

CALLER_ACCURACY = f"""
    SELECT dataset, caller_id, count(*) AS n_labelled, {_ACCURACIES}
    FROM ({_LOGGED_PREDICTIONS}) GROUP BY 1, 2"""
