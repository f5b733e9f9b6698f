"""DuckDB SQL equivalents of `holdfast.queries.serving`, each expressed as a batch query."""

from holdfast.datasets import SHOP
from holdfast.queries.common_sql import (
    CURRENT_VERSIONS,
    IS_OBJECT,
    unpivot,
    customers,
    entries,
    json_members,
    per_dataset,
    probabilities,
    union,
    nan_to_null,
)
from holdfast.queries.monitoring_sql import drift_tests

_REQUESTS = f"""
    SELECT *, count(*) AS n_copies,
           if({IS_OBJECT}, list_unique(json_keys(try_cast(payload AS JSON))), NULL)::INT AS n_keys,
           (CASE WHEN endpoint = '/v1/predict' THEN 1 WHEN endpoint = '/v2/predict' THEN 2
                 WHEN n_keys <= 13 THEN 2 WHEN n_keys > 13 THEN 1 END)::BIGINT AS first_choice
    FROM score_requests GROUP BY request_id, sent_at, caller_id, endpoint, payload"""

# `shaped` has one row per (payload, model version) whose keys and fields match exactly.
_VALIDATION_CTES = f"""
    WITH requests AS ({_REQUESTS}), sent AS (
        SELECT *, count(*) OVER (PARTITION BY payload) AS width FROM ({json_members("score_requests")})
        WHERE key NOT IN ('CustomerID', 'customerID', 'UpdatedAt', 'Churn')
    ), expected AS (
        SELECT *, field_name AS key, {nan_to_null("fill_value")} IS NULL AS is_text,
               count(*) OVER (PARTITION BY model_version) AS width
        FROM model_features
    ), shaped AS MATERIALIZED (
        SELECT payload, model_version,
               bool_and(kind = 'NULL' OR if(is_text, kind = 'VARCHAR',
                                            kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) AS well_typed,
               list(if(is_text, list_position(categories, text) - 1,
                       coalesce(try_cast(text AS DOUBLE), fill_value))
                    ORDER BY feature_no) AS vector
        FROM sent JOIN expected USING (key, width)
        GROUP BY payload, model_version, width HAVING count(*) = width
    ), fits AS MATERIALIZED (
        SELECT payload, model_version, dataset, vector,
               model_version IN ({CURRENT_VERSIONS}) AS is_current
        FROM shaped JOIN model_versions USING (model_version)
        WHERE well_typed AND list_count(vector) = len(vector)
    ), answers AS (
        SELECT * FROM fits JOIN ({probabilities("fits")}) USING (model_version, vector)
    ), admitted AS (
        SELECT * FROM requests LEFT JOIN (FROM fits WHERE is_current) USING (payload)
    )"""

_OUTCOME = "if(predicted IS NULL, 'rejected', 'scored') AS outcome"

SERVE_REQUEST_STREAM = f"""{_VALIDATION_CTES}
    SELECT request_id, {_OUTCOME}, dataset, model_version, predicted AS prediction,
           dataset <> first_choice AS fell_back
    FROM requests LEFT JOIN (FROM answers WHERE is_current) USING (payload)"""

SERVE_WITH_MODEL_REFRESH = f"""{_VALIDATION_CTES}
    SELECT request_id, {_OUTCOME}, dataset, model_version, predicted AS prediction
    FROM requests LEFT JOIN (
        SELECT request_id, answers.* FROM requests JOIN answers USING (payload)
        WHERE model_version = (SELECT max(model_version) FROM model_versions v
                               WHERE v.dataset = answers.dataset AND created_at <= sent_at)
    ) USING (request_id)"""

ROUTE_REQUESTS = (
    f"SELECT request_id, n_keys, first_choice AS dataset FROM ({_REQUESTS})"
)

REJECT_REQUESTS = f"""{_VALIDATION_CTES}
    SELECT request_id, caller_id,
           CASE WHEN n_keys IS NULL THEN 'malformed' WHEN well_typed IS NULL THEN 'wrong_fields'
                WHEN NOT well_typed THEN 'wrong_type' ELSE 'unknown_category' END AS reason
    FROM admitted
    LEFT JOIN (FROM shaped WHERE model_version IN ({CURRENT_VERSIONS})) USING (payload)
    WHERE dataset IS NULL"""

STREAM_HOURLY_PREDICTIONS = f"""{_VALIDATION_CTES}
    SELECT date_trunc('hour', sent_at) AS hour_start, coalesce(dataset, 0) AS dataset,
           count(*) AS n_requests, sum(predicted)::BIGINT AS n_churn, avg(predicted) AS churn_share
    FROM requests LEFT JOIN (FROM answers WHERE is_current) USING (payload) GROUP BY 1, 2"""

CALLER_OUTCOMES = f"""{_VALIDATION_CTES}
    SELECT caller_id, count(*) AS n_requests, sum(n_copies - 1)::BIGINT AS n_redelivered,
           count(*) FILTER (dataset = first_choice) AS n_direct,
           count(*) FILTER (dataset <> first_choice) AS n_fallback,
           count(*) FILTER (dataset IS NULL) AS n_rejected
    FROM admitted GROUP BY 1"""

FALLBACK_ROUTE = f"""{_VALIDATION_CTES}
    SELECT request_id, caller_id, endpoint, dataset FROM admitted WHERE dataset <> first_choice"""

PREDICTION_LOG_APPEND = """
    SELECT dataset, logged_at::DATE AS log_day, count(*) AS n_entries,
           sum(prediction)::BIGINT AS n_churn, sum(strlen(payload))::BIGINT AS payload_bytes
    FROM prediction_log GROUP BY 1, 2"""

LOG_STATUS = """
    SELECT dataset, count(*) OVER own AS n_entries, logged_at AS newest_at,
           log_id AS newest_log_id, prediction AS newest_prediction
    FROM prediction_log WINDOW own AS (PARTITION BY dataset)
    QUALIFY row_number() OVER (own ORDER BY logged_at DESC, log_id DESC) = 1"""

STREAM_LOG_STATUS = LOG_STATUS

STREAM_LATEST_PREDICTION = per_dataset(lambda d: f"""
        SELECT customer_id, log_id, logged_at, prediction, count(*) OVER own AS n_entries
        FROM ({entries(d)}) WHERE customer_id IS NOT NULL
        WINDOW own AS (PARTITION BY customer_id)
        QUALIFY row_number() OVER (own ORDER BY logged_at DESC, log_id DESC) = 1""")

_SHOP_DAYS = (
    "SELECT list(DISTINCT logged_at::DATE) FROM prediction_log WHERE dataset = 1"
)
_DAILY_BASELINE_AND_CURRENT = union(
    [
        f"""SELECT *, unnest(({_SHOP_DAYS})) AS log_day, true AS a
            FROM ({unpivot(customers(SHOP), SHOP, SHOP.discrete_features)})""",
        unpivot(
            entries(SHOP),
            SHOP,
            SHOP.discrete_features,
            "logged_at::DATE log_day, true AS b,",
        ),
    ]
)

STREAM_DAILY_DRIFT = f"""
    SELECT log_day, column_name, n_current, statistic, category
    FROM ({drift_tests(_DAILY_BASELINE_AND_CURRENT, SHOP, "log_day, column_name")})"""
