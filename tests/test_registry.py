from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast import SHOP, TELCO
from holdfast.learning.examples import TrainingSet
from holdfast.learning.mllib import fit_decision_tree
from holdfast.learning.trees import Node
from holdfast.operators.cleaning import SchemaError
from holdfast.operators.frames import with_columns
from holdfast.plans import scoring
from holdfast.plans.promotion import promote_best_runs
from holdfast.runtime import local_table
from holdfast.sources.incremental import AppendTable
from holdfast.sources.tables import SCHEMAS, read_customers, read_table, table_path
from holdfast.streaming.serving import ServingModels
from holdfast.tracking.registry import (
    ModelLoadError,
    ModelRegistry,
    RegistrationRequest,
)
from tests.builders import payload, make_request, shop
from tests.comparing import assert_same_rows, to_rows


def test_interrupted_publish_leaves_no_partial_version(
    spark, registry, output, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    large_model = registry.load(registry.find(SHOP))
    small_model = replace(large_model, trees=((Node(value=0.25),),))
    target = ModelRegistry(spark, output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append_new", simulate_crash)
        target.publish([RegistrationRequest.of(large_model, "run a")], "monday")
    assert target.versions() == []

    requests = [
        RegistrationRequest.of(small_model, "run b"),
        RegistrationRequest.of(large_model, "run a"),
    ]
    versions = target.publish(requests, "tuesday")
    assert target.publish(requests, "tuesday") == versions == target.versions()
    assert target.load_all(versions) == {1: small_model, 2: large_model}
    assert 0 < versions[0].model_size_bytes < versions[1].model_size_bytes


def test_import_preserves_versions_and_models(spark, registry, output):
    target = ModelRegistry(spark, output)
    target.import_from(registry)
    target.import_from(registry)
    assert target.versions() == registry.versions()
    assert target.load_all(target.versions()) == registry.load_all(registry.versions())


def test_batch_scoring_requires_features_but_not_label(spark, registry, output):
    rows = [shop(), shop(customer_id=2, gender="f", marital_status=None)]
    customers_df = local_table(spark, rows, SHOP.schema).drop("churn")
    with pytest.raises(SchemaError, match="complain is missing"):
        registry.load(registry.find(SHOP)).score(customers_df.drop("complain"))

    scoring.batch_score(customers_df, SHOP, registry, output)
    tables = scoring.batch_score(customers_df, SHOP, registry, output, model_version=3)
    null_flags_df = tables["predictions"].selectExpr(
        "customer_id", "model_version", "prediction IS NULL"
    )
    assert_same_rows(to_rows(null_flags_df), [(1, 3, False), (2, 3, True)])
    unscorable_df = tables["unscorable"].select("customer_id", "unknown_columns")
    assert to_rows(unscorable_df) == [(2, "gender,marital_status")]


def test_promotion_reports_dataset_without_runs(spark, tiny, output, caplog):
    runs_df = read_table(spark, tiny, "experiment_runs")
    shop_runs_df = runs_df.filter(
        "exists(params, p -> p.param_name = 'dataset' AND p.param_value = '1')"
    )
    target = ModelRegistry(spark, output)
    report_df = promote_best_runs(
        shop_runs_df, read_table(spark, tiny, "run_metrics"), target, "job"
    )
    assert_same_rows(
        to_rows(report_df.select("dataset", "new_version")), [(1, 1), (2, None)]
    )
    assert "telco dataset has no run" in caplog.text
    assert len(list(Path(table_path(output, "model_versions")).glob("*.parquet"))) == 1


def test_scoring_uses_latest_available_model_after_promoting_run_without_model(
    spark, tiny, registry, output, caplog
):
    target = ModelRegistry(spark, output)
    target.import_from(registry)
    tracking_dfs = (
        read_table(spark, tiny, name) for name in ("experiment_runs", "run_metrics")
    )
    promote_best_runs(*tracking_dfs, target, "job")
    assert [version.has_model for version in target.versions()] == [True] * 8 + [
        False
    ] * 2
    assert (
        target.current() == registry.current()
        and "version 9 has no model" in caplog.text
    )
    tables = scoring.batch_score(
        local_table(spark, [shop()], SHOP.schema), SHOP, target, output
    )
    assert (
        tables["predictions"].first().model_version == registry.find(SHOP).model_version
    )


def test_model_with_high_cardinality_feature_is_trained_stored_and_served(
    spark, output
):
    # Synthetic free-text feature: the upper half of the sorted values identifies churned customers.
    base_df = spark.range(120_000).select(
        "id", *(F.lit(v).alias(c) for c, v in shop().items())
    )
    customers_df = with_columns(
        base_df,
        customer_id="id",
        churn="id div 60000",
        gender="format_string('g%06d', id)",
    ).drop("id")
    fitted_model = fit_decision_tree(
        TrainingSet.prepare(customers_df, SHOP), max_depth=1
    )
    assert fitted_model.signature.category_table.count() == 120_000
    target = ModelRegistry(spark, output)
    loaded_model = target.load(
        *target.publish([RegistrationRequest.of(fitted_model, "run")], "job")
    )

    categories = ["g000007", "g119999", "unlisted", None]
    input_df = local_table(
        spark, (shop(gender=category) for category in categories), SHOP.schema
    )
    scored_df = loaded_model.score(input_df)
    assert scored_df.columns == [*SHOP.columns, "probability", "prediction"]
    assert_same_rows(
        to_rows(scored_df.select("gender", "prediction")),
        zip(categories, [0, 1, None, None]),
    )
    assert (
        scoring.batch_score(input_df, SHOP, target, output)["unscorable"].count() == 2
    )

    requests = (
        make_request(i, payload(SHOP, Gender=category))
        for i, category in enumerate(categories)
    )
    requests_df = local_table(spark, requests, SCHEMAS["score_requests"])
    responses_df = ServingModels(target).answer(requests_df, []).orderBy("request_id")
    outcomes = [row.reason or row.prediction for row in responses_df.collect()]
    assert outcomes == [0, 1, *["unknown_category"] * 2]
