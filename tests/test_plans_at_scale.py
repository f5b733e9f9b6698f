"""Tests for the shuffle behavior of query plans on large or high-cardinality data."""

import re

from holdfast import SHOP
from holdfast.operators import drift, ordering
from holdfast.operators.frequencies import value_counts
from holdfast.runtime import BROADCAST_ROWS, WINDOW_ROWS, checkpoint, local_table
from holdfast.sources.tables import SCHEMAS
from holdfast.streaming.arrivals import MicroBatch
from holdfast.streaming.serving import RequestRouter
from tests.builders import payload, make_request


def _get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_batch_does_not_shuffle_stored_keys_or_partition_by_payload(
    spark, output, lower
):
    def make_batch(*request_ids: int):
        requests = (
            make_request(request_id, payload(SHOP)) for request_id in request_ids
        )
        return local_table(spark, requests, SCHEMAS["score_requests"])

    router = RequestRouter(spark, output)
    router.process(make_batch(*range(50)), 0)
    micro_batch = MicroBatch(make_batch(48, 60, 60, 61), "request_id", "sent_at")

    lookup_plan = _get_physical_plan(micro_batch.stored_in(router.routed))
    assert (
        "hashpartitioning" not in lookup_plan
        and "GreaterThanOrEqual(request_id,48)" in lookup_plan
    )
    new_df = micro_batch.fresh(router.routed)
    assert re.findall(
        r"hashpartitioning\((\w+)#\w+, \d+\)", _get_physical_plan(new_df)
    ) == ["request_id"]
    assert _get_physical_plan(new_df).count("hashpartitioning") == 1
    lower(BROADCAST_ROWS, 0)
    for df in (new_df, micro_batch.fresh(router.routed)):
        assert sorted(row.request_id for row in df.collect()) == [60, 61]


def test_value_shared_by_all_callers_is_spread_across_range_partitions(
    spark, lower, monkeypatch
):
    def capture_checkpoint(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    checkpoints = []
    lower(WINDOW_ROWS, 500)
    monkeypatch.setattr(ordering, "checkpoint", capture_checkpoint)
    baseline_df = value_counts(spark.range(4).selectExpr("double(id) AS x"), ["x"])
    current_df = value_counts(
        spark.range(4_000).selectExpr("id AS caller", "1D AS x"), ["x"], ["caller"]
    )
    drift_df = drift.continuous_drift_by_group(baseline_df, current_df, "caller")
    assert drift_df.groupBy("statistic").count().collect() == [(0.5, 4_000)]
    partition_sizes = [
        size for _, size in checkpoints[-1].groupBy("_range").count().collect()
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 2 * 4_000 / len(
        partition_sizes
    )
    assert "SortMergeJoin" not in _get_physical_plan(drift_df)
