"""Tests for load balancing across correlation matrix tasks, using synthetic customers."""

import numpy as np
import pandas as pd
import pytest

from holdfast.queries import exploration
from holdfast.runtime import SizeThreshold, repartition_if_skewed, repartition_if_small
from tests.builders import NAN, shop, write_rows
from tests.event_log import logged_stages

MIN_SPLIT_BYTES = SizeThreshold("spark.sql.files.openCostInBytes", 4 << 20)
N_PAIRS = 14 * 15 // 2


def _count_records_read(task: dict) -> int:
    shuffle_records = task["Shuffle Read Metrics"]["Total Records Read"]
    return task["Input Metrics"]["Records Read"] + shuffle_records


def test_single_row_group_with_empty_splits_is_distributed_across_cores(
    spark, tmp_path, lower
):
    lower(MIN_SPLIT_BYTES, 1)
    distinct_customers = [
        shop(
            customer_id=i,
            churn=i % 2,
            tenure=(i, None, NAN)[i % 3],
            cashback_amount=i % 17,
        )
        for i in range(799)
    ]
    customers = [*distinct_customers, *[shop()] * 200, dict.fromkeys(shop())]
    write_rows(tmp_path / "shop_customers.parquet", "shop_customers", customers)
    with logged_stages(spark, tmp_path) as stages:
        matrix_pdf = exploration.correlation_matrix(spark, str(tmp_path)).toPandas()
    n, r = (
        matrix_pdf.pivot(index="column_a", columns="column_b", values=name)
        for name in "nr"
    )
    numeric_pdf = pd.DataFrame(customers)[n.columns]
    non_null_mask = numeric_pdf.notna().astype(int)
    assert n.shape == (14, 14) and np.array_equal(n, non_null_mask.T @ non_null_mask)
    assert np.allclose(r, numeric_pdf.corr(), rtol=1e-9, atol=1e-12, equal_nan=True)

    tasks = (task for stage in stages.values() for task in stage)
    pairwise_tasks = (
        t
        for t in tasks
        if t["Shuffle Write Metrics"]["Shuffle Records Written"] == N_PAIRS
    )
    rows_per_core = len(customers) / spark.sparkContext.defaultParallelism
    assert max(map(_count_records_read, pairwise_tasks)) == rows_per_core


def test_skewed_partition_of_duplicates_is_rebalanced(spark):
    duplicates_df = spark.range(400, numPartitions=1).selectExpr("bigint(NULL) AS id")
    rebalanced_df = repartition_if_skewed(
        duplicates_df.union(spark.range(28, numPartitions=7))
    )
    sizes_df = (
        rebalanced_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert [size for _, size in sizes_df.collect()] == [107] * 4


@pytest.mark.parametrize(
    "n_rows, n_splits", [(0, 4), (2, 1), (900, 1), (900, 3), (900, 30)]
)
def test_empty_and_balanced_scans_are_not_reshuffled(n_rows, n_splits, spark):
    scan_df = repartition_if_small(spark.range(n_rows, numPartitions=n_splits))
    assert repartition_if_skewed(scan_df) is scan_df
