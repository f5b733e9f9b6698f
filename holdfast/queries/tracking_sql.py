"""DuckDB SQL equivalents of `holdfast.queries.tracking`."""

from holdfast.queries.common_sql import nan_to_null
from holdfast.tracking.runs import METRICS, PARAMETERS

_PARAMETERS = ", ".join(
    f"[p.param_value FOR p IN params IF p.param_name = '{name}'][1] AS {name}"
    for name in PARAMETERS
)
_FINAL_METRICS = f"""
    SELECT run_id, {", ".join(f"max(x) FILTER (name = '{v}') AS {c}" for c, v in METRICS.items())}
    FROM (SELECT run_id, metric_name AS name, {nan_to_null("metric_value")} AS x
          FROM run_metrics
          QUALIFY row_number() OVER (
              PARTITION BY run_id, name ORDER BY logged_at DESC, x DESC NULLS LAST) = 1)
    GROUP BY 1"""

RUN_LOG = f"""
    SELECT run_id, experiment, run_name, lifecycle_stage, {_PARAMETERS}, {", ".join(METRICS)}
    FROM experiment_runs LEFT JOIN ({_FINAL_METRICS}) USING (run_id)"""

_ACTIVE_RUNS = f"SELECT * FROM ({RUN_LOG}) WHERE experiment = 'training' AND lifecycle_stage = 'active'"

TOP_RUNS = f"""
    SELECT run_id, row_number() OVER (ORDER BY training_accuracy DESC, run_id)::INT AS place,
           training_accuracy, dataset, classifier
    FROM ({_ACTIVE_RUNS}) WHERE training_accuracy IS NOT NULL QUALIFY place <= 1"""

BEST_RUN = f"""
    SELECT dataset::BIGINT AS dataset, run_id, classifier, test_accuracy
    FROM ({_ACTIVE_RUNS}) WHERE dataset IN ('1', '2') AND test_accuracy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY test_accuracy DESC, run_id) = 1"""

REGISTER_BEST_MODEL = f"""
    SELECT *,
           (SELECT max(model_version) FROM model_versions v WHERE v.dataset = best.dataset)
               AS previous_version,
           (SELECT max(model_version) FROM model_versions) + row_number() OVER (ORDER BY dataset)
               AS new_version
    FROM ({BEST_RUN}) best"""

MODEL_STATUS = f"""
    SELECT dataset, model_version, model_uuid, model_size_bytes, run_id, created_at, run_name,
           test_accuracy, count(log_id) AS n_logged, max(logged_at) AS last_logged_at
    FROM (SELECT * FROM model_versions
          QUALIFY model_version = max(model_version) OVER (PARTITION BY dataset))
    LEFT JOIN experiment_runs USING (run_id)
    LEFT JOIN ({_FINAL_METRICS}) USING (run_id)
    LEFT JOIN prediction_log USING (dataset)
    GROUP BY ALL"""

SPLIT_COUNTS = """
    SELECT model_version, column_name, count(tree_no) AS n_splits,
           count(DISTINCT tree_no) AS n_trees,
           coalesce(sum(gain) / nullif(sum(sum(gain)) OVER version, 0), 0) AS importance,
           row_number() OVER (version ORDER BY n_splits DESC, feature_no)::INT AS place
    FROM model_features LEFT JOIN model_nodes USING (model_version, feature_no)
    GROUP BY model_version, feature_no, column_name
    WINDOW version AS (PARTITION BY model_version)"""
