import math
from pathlib import Path

from holdfast import SHOP, TELCO
from holdfast.operators.drift import drifted_columns
from holdfast.plans import exploration, monitoring
from holdfast.queries.monitoring_sql import SHOP_DRIFT_SCORES
from holdfast.sources.tables import SCHEMAS, read_customers, read_if_present, read_table
from tests.comparing import assert_matches_sql, assert_same_rows, to_rows


def test_exploration_writes_all_reports_for_telco(spark, tiny, output):
    reports = exploration.explore(read_customers(spark, tiny, TELCO), TELCO, output)
    assert len(reports) == 10 and {path.name for path in Path(output).iterdir()} == set(
        reports
    )
    missing_before, missing_after = (
        {row.column_name for row in reports[f"missing_{stage}"].collect()}
        for stage in ("before", "after")
    )
    assert missing_before - missing_after == set(TELCO.numeric_features)
    assert reports["correlation_matrix"].count() == 16


def test_drift_check_writes_consistent_reports(spark, tiny, registry, output):
    customers_df = read_customers(spark, tiny, SHOP)
    log_df = read_table(spark, tiny, "prediction_log")
    reports = monitoring.check_drift(customers_df, log_df, SHOP, registry, output)
    sample_sizes = to_rows(
        reports["scores"].select("column_name", "n_baseline", "n_current")
    )
    profile_counts_df = (
        reports["profiles"].groupBy("column_name").pivot("side").sum("n")
    )
    assert len(sample_sizes) == 19
    assert_same_rows(to_rows(profile_counts_df), sample_sizes)
    for name, n_columns in (("histograms", 2), ("prediction_difference", 1)):
        totals = to_rows(
            reports[name].groupBy("column_name").sum("n_baseline", "n_current")
        )
        assert len(totals) == n_columns and set(totals) < set(sample_sizes)


def test_drift_check_handles_missing_prediction_log(spark, tiny, registry, output):
    log_df = read_if_present(spark, f"{output}/no log yet", SCHEMAS["prediction_log"])
    customers_df = read_customers(spark, tiny, TELCO)
    reports = monitoring.check_drift(customers_df, log_df, TELCO, registry, output)
    assert {row.category for row in reports["scores"].collect()} == {"UNSCORED"}
    assert drifted_columns(reports["scores"]).count() == 0


def test_resampled_feature_drifts_and_other_features_are_unchanged(
    spark, tiny, registry, output
):
    customers_df = read_customers(spark, tiny, SHOP)
    log_df = read_table(spark, tiny, "prediction_log")
    tables = monitoring.measure_sensitivity(
        customers_df, log_df, SHOP, registry, output
    )
    original_scores_df = tables["sensitivity"].selectExpr(
        "column_name", "statistic_before AS statistic", "category_before AS category"
    )
    reference_sql = (
        f"SELECT column_name, statistic, category FROM ({SHOP_DRIFT_SCORES})"
    )
    assert_matches_sql(original_scores_df, reference_sql, tiny)

    results = {name: scores for name, *scores in tables["sensitivity"].collect()}
    assert (
        results.pop("gender")[3] == "DRIFT"
        and results.pop("prediction")[3] != "UNSCORED"
    )
    assert all(scores[:2] == scores[2:] for scores in results.values())
    resampled_counts = dict(
        tables["value_counts"].filter("stage = 'after'").drop("stage").collect()
    )
    n = customers_df.count()
    assert resampled_counts["F"] + resampled_counts["M"] == n and abs(
        resampled_counts["F"] / n - 0.75
    ) < 2 / math.sqrt(n)
