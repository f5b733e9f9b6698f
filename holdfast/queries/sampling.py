"""Queries that sample, shuffle and split the shop customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import SHOP
from holdfast.operators import sampling
from holdfast.operators.cleaning import filter_labelled, nan_to_null
from holdfast.operators.ordering import top_n_rows
from holdfast.operators.sampling import DEFAULT_SEED, DEFAULT_TEST_SHARE
from holdfast.plans.monitoring import SKEWED_CODES
from holdfast.plans.preparation import write_split
from holdfast.runtime import scratch_folder
from holdfast.sources.tables import read_customers


def first_n(spark: SparkSession, folder: str, n: int = 300) -> DataFrame:
    """Return a preview of the `n` customers with the lowest IDs."""
    return nan_to_null(top_n_rows(read_customers(spark, folder, SHOP), [SHOP.key], n))


def seeded_shuffle(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the customers of each class in a reproducible random order."""
    customers = _customers_with_random_draw(spark, folder, seed).select(
        SHOP.key, SHOP.label, "draw"
    )
    return sampling.shuffle_within_classes(customers, SHOP.label).drop("draw")


def holdout_split(
    spark: SparkSession,
    folder: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the labelled customers into training and test sets of exact sizes."""
    split = sampling.holdout_split(
        _customers_with_random_draw(spark, folder, seed), test_share
    )
    return write_split(split, scratch_folder(spark, "split")).select(
        SHOP.key, SHOP.label, "subset"
    )


def balanced_split(
    spark: SparkSession,
    folder: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a split whose training set has equal numbers of churned and retained customers."""
    split = sampling.balanced_split(
        _customers_with_random_draw(spark, folder, seed), SHOP.label, test_share
    )
    stored_split = write_split(split, scratch_folder(spark, "split"))
    return stored_split.select(SHOP.key, SHOP.label, "min_subset", "subset")


def stratified_folds(
    spark: SparkSession, folder: str, folds: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled customers to cross-validation folds that preserve the class ratio."""
    assignments = sampling.stratified_folds(
        _customers_with_random_draw(spark, folder, seed), SHOP.label, folds
    )
    return assignments.select(SHOP.key, SHOP.label, "fold")


def perturb_column(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer's gender and a resampled code that is 0 with probability 0.75."""
    genders = read_customers(spark, folder, SHOP).select(SHOP.key, "gender")
    codes = [f"{code}L" for code in SKEWED_CODES]
    return sampling.redraw(genders, "gender_code", codes, SHOP.key, seed)


def _customers_with_random_draw(
    spark: SparkSession, folder: str, seed: int
) -> DataFrame:
    customers = filter_labelled(read_customers(spark, folder, SHOP), SHOP.label)
    return sampling.with_random_draw(customers, SHOP.key, seed)
