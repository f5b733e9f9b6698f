"""DuckDB SQL for the exact results of `holdfast.queries.monitoring`."""

from collections.abc import Sequence

from holdfast.datasets import SHOP, TELCO, Dataset
from holdfast.queries.common_sql import (
    SUMMARY,
    bin_edges,
    bin_index,
    unpivot,
    customers,
    entries,
    names,
    per_dataset,
    scored,
    union,
    with_fields,
)

_SCALED_STATISTIC = (
    "statistic * sqrt(n_baseline * n_current / (n_baseline + n_current))"
)
_KS_P_VALUE = f"""if({_SCALED_STATISTIC} < 0.1, 1, 2 * list_sum(
    [pow(-1, j - 1) * exp(-2 * pow(j * {_SCALED_STATISTIC}, 2)) FOR j IN range(1, 200)]))"""
# One minus the power series of the lower incomplete gamma function.
_CHI_SQUARE_P_VALUE = """if(statistic = 0, 1, 1 - list_sum([
    exp(((n_values - 1) / 2 + j) * ln(statistic / 2) - statistic / 2
        - lgamma((n_values + 1) / 2 + j))
    FOR j IN range(200 + statistic::BIGINT)]))"""
_DRIFT_CATEGORY = """CASE WHEN statistic IS NULL THEN 'UNSCORED' WHEN tail < 0.05 THEN 'DRIFT'
    WHEN tail < 0.15 THEN 'POSSIBLE_DRIFT' ELSE 'NO_DRIFT' END"""


def drift_tests(unpivoted_sql: str, dataset: Dataset, key: str = "column_name") -> str:
    """Build SQL to test drift per `key`, where `a` flags baseline rows and `b` current rows."""
    return f"""
        WITH steps AS (
            SELECT *, sum(a) OVER whole AS a_all, sum(b) OVER whole AS b_all,
                   sum(a) OVER (whole ORDER BY x) / a_all - sum(b) OVER (whole ORDER BY x) / b_all
                       AS gap,
                   (a + b) * a_all / (a_all + b_all) AS a_due, a + b - a_due AS b_due
            FROM (SELECT {key}, x, if(x IS NULL, item, NULL),
                         count(item) FILTER (a) AS a, count(item) FILTER (b) AS b
                  FROM ({unpivoted_sql}) GROUP BY ALL)
            WINDOW whole AS (PARTITION BY {key})
        ), statistics AS (
            SELECT {key},
                   if(column_name IN {dataset.continuous_features}, 'ks', 'chi_square')
                       AS test_name,
                   sum(a)::BIGINT AS n_baseline, sum(b)::BIGINT AS n_current,
                   count(*) FILTER (a + b > 0) AS n_values,
                   CASE WHEN least(n_baseline, n_current) = 0 THEN NULL
                        WHEN test_name = 'ks' THEN max(abs(gap))
                        ELSE sum(pow(a - a_due, 2) / a_due + pow(b - b_due, 2) / b_due)
                                 FILTER (a + b > 0) END AS statistic
            FROM steps GROUP BY {key}
        )
        SELECT *, CASE WHEN statistic IS NULL THEN NULL
                       WHEN test_name = 'ks' THEN {_KS_P_VALUE}
                       ELSE {_CHI_SQUARE_P_VALUE} END AS tail,
               if(tail < 1e-9, 0, tail) AS p_value, {_DRIFT_CATEGORY} AS category
        FROM statistics"""


def _baseline_and_current(dataset: Dataset, columns: Sequence[str]) -> str:
    baseline = customers(dataset)
    if "prediction" in columns:
        baseline = (
            f"SELECT *, predicted AS prediction FROM ({scored(baseline, dataset)})"
        )
    return union(
        [
            unpivot(baseline, dataset, columns, "true AS a, false AS b,"),
            unpivot(entries(dataset), dataset, columns, "false AS a, true AS b,"),
            names(columns),
        ]
    )


DRIFT_BASELINE = f"""
    SELECT customer_id, {", ".join(SHOP.features)}, predicted AS prediction
    FROM ({scored(customers(SHOP), SHOP)})"""

NUMERIC_DRIFT = f"""
    SELECT dataset, column_name, n_baseline, n_current, statistic, p_value, category
    FROM ({per_dataset(lambda d: drift_tests(_baseline_and_current(d, d.continuous_features), d))})"""

CATEGORICAL_DRIFT = f"""
    SELECT dataset, column_name, n_baseline, n_current, n_values, statistic, p_value, category
    FROM ({per_dataset(lambda d: drift_tests(_baseline_and_current(d, d.discrete_features), d))})"""

SHOP_DRIFT_SCORES = f"""
    SELECT column_name, test_name, n_baseline, n_current, statistic, p_value, category
    FROM ({drift_tests(_baseline_and_current(SHOP, [*SHOP.features, "prediction"]), SHOP)})"""

DRIFT_CHECK = f"{SHOP_DRIFT_SCORES} WHERE category IN ('DRIFT', 'POSSIBLE_DRIFT')"

DRIFT_REPORT = f"""
    WITH sides AS ({_baseline_and_current(TELCO, [*TELCO.features, "prediction"])})
    SELECT column_name, n_baseline, n_current,
           count(*) FILTER (a AND item IS NULL) AS missing_baseline,
           count(*) FILTER (b AND item IS NULL) AS missing_current,
           count(DISTINCT if(x = 0, '0', item)) FILTER (a) AS distinct_baseline,
           count(DISTINCT if(x = 0, '0', item)) FILTER (b) AS distinct_current,
           avg(x) FILTER (a) AS mean_baseline, avg(x) FILTER (b) AS mean_current,
           statistic, category
    FROM sides JOIN ({drift_tests("FROM sides", TELCO)}) USING (column_name) GROUP BY ALL"""

PAIRED_HISTOGRAM = f"""
    WITH ranged AS (
        SELECT *, min(x) OVER own AS lo, max(x) OVER own AS hi
        FROM ({_baseline_and_current(SHOP, ["cashback_amount", "satisfaction_score"])}) WHERE x IS NOT NULL
        WINDOW own AS (PARTITION BY column_name)
    )
    SELECT column_name, bin_no::INT AS bin_no, {bin_edges(30)},
           count(*) FILTER (a) AS n_baseline, count(*) FILTER (b) AS n_current
    FROM (SELECT *, unnest(range(30)) AS bin_no
          FROM (SELECT DISTINCT column_name, lo, hi FROM ranged))
    LEFT JOIN (SELECT column_name, a, b, {bin_index(30)} AS bin_no FROM ranged)
    USING (column_name, bin_no) GROUP BY ALL"""

FREQUENCY_DIFFERENCE = f"""
    SELECT *, n_baseline - n_current AS count_difference,
           n_baseline / nullif(sum(n_baseline) OVER own, 0)
               - n_current / nullif(sum(n_current) OVER own, 0) AS share_difference,
           row_number() OVER (own ORDER BY n_baseline DESC, item)::INT AS place
    FROM (SELECT column_name, item,
                 count(*) FILTER (a) AS n_baseline, count(*) FILTER (b) AS n_current
          FROM ({_baseline_and_current(SHOP, [*SHOP.text_features, "prediction"])})
          WHERE item IS NOT NULL GROUP BY ALL)
    WINDOW own AS (PARTITION BY column_name) QUALIFY place <= 20"""

_MONITORED_FEATURES = ["tenure", "cashback_amount"]
_CALLER_REQUESTS = f"""SELECT DISTINCT * FROM ({with_fields("score_requests", map(SHOP.field, _MONITORED_FEATURES))})
            WHERE caller_id IS NOT NULL"""

DRIFT_BY_CALLER = f"""
    WITH sent AS (
        SELECT caller_id, column_name, x, 0 AS a, count(*) AS b
        FROM ({unpivot(_CALLER_REQUESTS, SHOP, _MONITORED_FEATURES, "caller_id,")}) WHERE x IS NOT NULL GROUP BY ALL
    ), baseline AS (
        SELECT column_name, x, count(*) AS a, 0 AS b
        FROM ({unpivot(customers(SHOP), SHOP, _MONITORED_FEATURES)}) WHERE x IS NOT NULL GROUP BY ALL
    ), steps AS (
        SELECT *, sum(a) OVER (own ORDER BY x) / sum(a) OVER own
                      - sum(b) OVER (own ORDER BY x) / sum(b) OVER own AS gap
        FROM (FROM sent UNION ALL BY NAME
              FROM baseline JOIN (SELECT DISTINCT caller_id, column_name FROM sent)
              USING (column_name))
        WINDOW own AS (PARTITION BY caller_id, column_name)
    ), statistics AS (
        SELECT caller_id, column_name, sum(a) AS n_baseline, sum(b)::BIGINT AS n_current,
               max(abs(gap)) AS statistic
        FROM steps GROUP BY ALL HAVING n_baseline > 0
    )
    SELECT caller_id, column_name, n_current, statistic, {_DRIFT_CATEGORY} AS category
    FROM (SELECT *, {_KS_P_VALUE} AS tail FROM statistics)"""

_PROFILED_COLUMNS = [SHOP.key, *SHOP.features, "prediction"]

COLUMN_PROFILE = f"""
    SELECT column_name,
           CASE WHEN column_name IN {SHOP.text_features} THEN 'string'
                WHEN column_name IN {SHOP.continuous_features} THEN 'double'
                ELSE 'bigint' END AS data_type,
           count(*) - count(item) - 1 AS n_missing,
           count(DISTINCT if(x = 0, '0', item)) AS n_distinct, {SUMMARY}
    FROM (SELECT * REPLACE (if(column_name = 'customer_id', NULL, x) AS x)
          FROM ({union([unpivot(entries(SHOP), SHOP, _PROFILED_COLUMNS), names(_PROFILED_COLUMNS)])}))
    GROUP BY 1"""

FREQUENT_ITEMS = per_dataset(lambda d: f"""
        SELECT column_name, item, count(*) AS n,
               row_number() OVER (PARTITION BY column_name ORDER BY n DESC, item)::INT AS place
        FROM ({unpivot(entries(d), d, [d.key, *d.discrete_features, "prediction"])})
        WHERE item IS NOT NULL GROUP BY 1, 2 QUALIFY place <= 20""")
