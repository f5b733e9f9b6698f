import math
from collections import Counter

import numpy as np
import pytest

from holdfast import SHOP
from holdfast.operators import sampling
from holdfast.plans.preparation import write_split
from holdfast.queries import sampling as queries
from tests.comparing import to_rows


def _create_sampling_df(spark, n_retained: int, n_churned: int, seed: int = 42):
    df = spark.range(n_retained + n_churned).selectExpr(
        "id", f"bigint(id >= {n_retained}) AS churn"
    )
    return sampling.with_random_draw(df, "id", seed)


@pytest.mark.parametrize(
    "n, share, n_test", [(0, 0.2, 0), (5, 0.3, 2), (15, 0.2, 3), (100, 0.07, 7)]
)
def test_holdout_split_has_exact_size(n, share, n_test, spark):
    split = sampling.holdout_split(_create_sampling_df(spark, n, 0), share)
    assert (split.n_train, split.n_test) == (n - n_test, n_test)
    assert split.subset("test").count() == n_test


def test_holdout_split_depends_on_seed_not_partitioning(spark):
    def get_test_ids(df):
        return {row.id for row in sampling.holdout_split(df).subset("test").collect()}

    df = _create_sampling_df(spark, 300, 100)
    assert (
        get_test_ids(df)
        == get_test_ids(df.repartition(7))
        == get_test_ids(_create_sampling_df(spark, 1, 399))
    )
    assert get_test_ids(df) != get_test_ids(
        _create_sampling_df(spark, 300, 100, seed=7)
    )


def test_holdout_threshold_is_exact_for_clustered_draws(spark):
    clustered_df = spark.range(-30_000, 30_000).selectExpr("id", "id * 1000003 AS draw")
    test_df = sampling.holdout_split(clustered_df, 0.25).subset("test")
    assert tuple(test_df.selectExpr("count(*)", "max(id)").first()) == (15_000, -15_001)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(250_010).selectExpr(
        "if(id < 250000, 0, id) AS x", "string(NULL) AS t"
    )
    split = sampling.holdout_split(sampling.with_random_draw(df, None))
    assert split.rows.selectExpr("count(DISTINCT draw)").first()[0] == 250_010
    assert split.subset("test").count() == 50_002


@pytest.mark.parametrize(
    "stayers, leavers, share, train, test",
    [
        (2, 3, 0.5, 1, (1, 2)),
        (4, 2, 0.5, 1, (2, 1)),
        (10, 10, 0.2, 8, (2, 2)),
        (200, 90, 0.3, 62, (29, 28)),
        (5, 1, 0.2, 0, (2, 1)),
        (5, 0, 0.2, 0, (0, 0)),
    ],
)
def test_balanced_split_undersamples(stayers, leavers, share, train, test, spark):
    split = sampling.balanced_split(
        _create_sampling_df(spark, stayers, leavers), "churn", share
    )
    sizes = Counter(to_rows(split.rows.select("subset", "churn")))
    assert (sizes["train", 0], sizes["train", 1]) == (train, train)
    assert (sizes["test", 0], sizes["test", 1]) == test
    assert (split.n_train, split.n_test) == (2 * train, sum(test))
    assert sizes.total() == (stayers + leavers if leavers else 0)


@pytest.mark.parametrize(
    "stayers, leavers, folds", [(101, 33, 2), (52, 3, 5), (1, 0, 3)]
)
def test_stratified_folds_are_balanced_per_class(stayers, leavers, folds, spark):
    folds_df = sampling.stratified_folds(
        _create_sampling_df(spark, stayers, leavers), "churn", folds
    )
    counts = Counter(to_rows(folds_df.select("churn", "fold")))
    for churn, class_size in enumerate((stayers, leavers)):
        fold_sizes = [counts[churn, fold] for fold in range(folds)]
        assert sum(fold_sizes) == class_size and max(fold_sizes) - min(fold_sizes) <= 1


def test_write_split_writes_train_and_test_with_all_columns(spark, output):
    write_split(sampling.holdout_split(_create_sampling_df(spark, 8, 2)), output)
    train_df, test_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("train", "test")
    )
    assert (train_df.count(), test_df.count(), test_df.columns) == (
        8,
        2,
        ["id", "churn", "subset"],
    )


def test_seeded_shuffle_ranks_each_class_independently_of_ids(spark, small):
    for _, class_pdf in (
        queries.seeded_shuffle(spark, small).toPandas().groupby("churn")
    ):
        assert sorted(class_pdf.place) == list(range(1, len(class_pdf) + 1))
        correlation = np.corrcoef(class_pdf.place, class_pdf.customer_id.rank())[0, 1]
        assert abs(correlation) < 5 / math.sqrt(len(class_pdf))


def test_split_queries_cover_labelled_customers_uniformly(spark, small):
    holdout_pdf = queries.holdout_split(spark, small).toPandas().sort_values(SHOP.key)
    test_mask = (holdout_pdf.subset == "test").to_numpy()
    assert test_mask.sum() == math.ceil(len(holdout_pdf) / 5)
    for half in np.array_split(test_mask, 2):
        assert abs(half.mean() - 0.2) < 3 / math.sqrt(len(holdout_pdf))
    for query in (queries.balanced_split, queries.stratified_folds):
        assert sorted(query(spark, small).toPandas().customer_id) == list(
            holdout_pdf.customer_id
        )


def test_perturbed_column_is_skewed_regardless_of_original_value(spark, small):
    perturbed_pdf = queries.perturb_column(spark, small).toPandas()
    assert set(perturbed_pdf.gender_code) == {0, 1}
    for _, group in [
        (None, perturbed_pdf),
        *perturbed_pdf.groupby(perturbed_pdf.gender.map(repr)),
    ]:
        assert abs(group.gender_code.mean() - 0.25) <= 2 / math.sqrt(len(group))
