"""Shared helpers for the query modules."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import DATASETS, SHOP, TELCO, Dataset
from holdfast.operators.frames import union_all
from holdfast.runtime import run_concurrently
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.tables import read_customers, table_path


def read_customer_tables(spark: SparkSession, folder: str) -> dict[Dataset, DataFrame]:
    return {dataset: read_customers(spark, folder, dataset) for dataset in DATASETS}


def per_dataset(
    spark: SparkSession,
    folder: str,
    build_report: Callable[[DataFrame, Dataset], DataFrame],
) -> DataFrame:
    """Apply `build_report` to each customer table and union the results, tagged by `dataset`."""

    def build_tagged_report(dataset: Dataset) -> DataFrame:
        report = build_report(read_customers(spark, folder, dataset), dataset)
        return report.selectExpr(f"{dataset.number}L AS dataset", "*")

    return union_all(
        run_concurrently(
            [partial(build_tagged_report, dataset) for dataset in DATASETS]
        )
    )


def shop_workbooks(spark: SparkSession, folder: str) -> Deliveries:
    return Deliveries(spark, SHOP, table_path(folder, "shop_workbooks"), required=False)


def telco_files(spark: SparkSession, folder: str) -> Deliveries:
    return Deliveries(spark, TELCO, table_path(folder, "telco_files"), required=False)
