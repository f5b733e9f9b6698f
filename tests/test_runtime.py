import threading
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest

from holdfast import runtime
from holdfast.functions.literals import double, text
from holdfast.functions.values import category_code
from holdfast.queries import monitoring, sampling, serving
from holdfast.sources import folders
from tests.event_log import logged_stages, shuffle_sizes
from tests.odd_folder import EDGE_CASE_TEXTS


def _get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _create_stub_session(conf: dict) -> SimpleNamespace:
    sc = SimpleNamespace(getCheckpointDir=lambda: None)
    sc.setCheckpointDir = lambda path: setattr(sc, "folder", path)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_shared_folder_uses_checkpoint_dir_or_defaults_to_warehouse():
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert (
        runtime.shared_folder(_create_stub_session(conf))
        == "hdfs:///warehouse/_checkpoints"
    )
    configured_session = _create_stub_session(
        conf | {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.scratch_folder(configured_session, "job").startswith(
        "hdfs:///shared/holdfast/job-"
    )
    assert configured_session.sparkContext.folder == "hdfs:///shared/"


def test_staged_files_are_deleted_on_context_exit(spark):
    with runtime.staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        assert staged_df.count() == 3 and folders.exists(spark, files[0])
    assert not folders.exists(spark, files[0])
    assert folders.exists(spark, runtime.shared_folder(spark))


@pytest.mark.parametrize(
    "limit, join", [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_count_threshold(limit, join, spark, lower):
    lower(runtime.BROADCAST_ROWS, limit)
    assert join in _get_physical_plan(
        spark.range(9).join(runtime.broadcast_if_small(spark.range(5)), "id")
    )


@pytest.mark.parametrize(
    "number_type, dtype", [("float", np.float32), ("double", np.float64)]
)
def test_vectors_are_shuffled_in_original_dtype_and_summed_as_doubles(
    number_type, dtype, spark, tmp_path
):
    vectors = np.random.default_rng(0).uniform(1, 2, (2, 10_000)).astype(dtype)
    vectors[0, :3] = np.nan, np.inf, 0

    def get_partition_vector(batches):
        (batch,) = batches
        return vectors[batch["id"][0].as_py()]

    with logged_stages(spark, tmp_path) as stages:
        df = spark.range(2, numPartitions=2)
        total = runtime.sum_partition_vectors(
            df, get_partition_vector, 10_000, number_type
        )
    assert np.array_equal(total, vectors.sum(axis=0, dtype=np.float64), equal_nan=True)
    assert shuffle_sizes(stages)[0] < 1.1 * vectors.nbytes


@pytest.mark.parametrize(
    "n_tasks, lot_size, n_shuffles", [(3, 3, 1), (3, 2, 2), (None, 3, 2)]
)
def test_vector_sum_shuffles_once_when_known_task_count_fits_one_group(
    n_tasks, lot_size, n_shuffles, spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "_TASKS_PER_LOT", lot_size)
    with logged_stages(spark, tmp_path) as stages:
        df = spark.range(2, numPartitions=3)
        total = runtime.sum_partition_vectors(
            df, lambda _: np.arange(5_000), 5_000, n_tasks=n_tasks
        )
    assert np.array_equal(total, 3 * np.arange(5_000))
    assert len(shuffle_sizes(stages)) == n_shuffles


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 2 ids"):
        runtime.collect_bounded(spark.range(3), 2, "ids")


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def run_action(name: str) -> tuple:
        sc.setLocalProperty("own", name)
        barrier.wait(30)
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    results = runtime.run_concurrently(partial(run_action, name) for name in "ab")
    assert results == [("yes", "a"), ("yes", "b")]


def test_sql_literals_round_trip(spark):
    strings = ["", "it's", "back\\slash", "${env:HOME}", "a\nb", "📱", "-- /* ;"]
    numbers = [0.1 + 0.2, -1e-300, 1e22, float("-inf"), None]
    row = spark.range(1).selectExpr(*map(text, strings), *map(double, numbers)).first()
    assert list(row) == strings + numbers


@pytest.mark.parametrize("n_others", [0, 500])
def test_category_lookup_handles_low_and_high_cardinality(n_others, spark):
    codes = {
        category: i
        for i, category in enumerate([*EDGE_CASE_TEXTS, *map(str, range(n_others))])
    }
    input_values = [*codes, "unknown", None]
    df = runtime.local_table(spark, ({"x": x} for x in input_values), "x string")
    encoded_rows = df.selectExpr("x", category_code("x", codes)).collect()
    assert dict(encoded_rows) == {x: codes.get(x) for x in input_values}


def test_limits_apply_before_shuffle_and_fold_assignment_does_not_shuffle(spark, tiny):
    assert "20, Partial" in _get_physical_plan(monitoring.frequent_items(spark, tiny))
    assert "TakeOrderedAndProject" in _get_physical_plan(sampling.first_n(spark, tiny))
    assert "Exchange" not in _get_physical_plan(sampling.stratified_folds(spark, tiny))


def test_request_validation_uses_no_python_udfs_or_joins(spark, tiny):
    plan = _get_physical_plan(serving.caller_outcomes(spark, tiny))
    assert "Python" not in plan and "Join" not in plan
