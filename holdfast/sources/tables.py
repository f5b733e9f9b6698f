"""Table schemas and helpers for reading and writing tables as Parquet."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import SHOP, TELCO, Dataset
from holdfast.runtime import local_table, run_concurrently
from holdfast.sources import folders

SCHEMAS = {
    "shop_customers": SHOP.schema,
    "telco_customers": TELCO.schema,
    "shop_workbooks": "file_id bigint, file_name string, xlsx_bytes binary",
    "telco_files": "file_id bigint, file_name string, csv_text string",
    "score_requests": (
        "request_id bigint, sent_at timestamp_ntz, caller_id bigint, endpoint string,"
        " payload string"
    ),
    "prediction_log": (
        "log_id string, logged_at timestamp_ntz, caller_id bigint, dataset bigint,"
        " payload string, prediction bigint"
    ),
    "experiment_runs": (
        "run_id string, experiment string, run_name string, lifecycle_stage string,"
        " run_status string, started_at timestamp_ntz,"
        " params array<struct<param_name: string, param_value: string>>"
    ),
    "run_metrics": (
        "run_id string, metric_name string, metric_value double, logged_at timestamp_ntz"
    ),
    "model_versions": (
        "model_version bigint, dataset bigint, classifier string, run_id string,"
        " model_uuid string, model_size_bytes bigint, created_at timestamp_ntz"
    ),
    "model_features": (
        "model_version bigint, feature_no bigint, column_name string, field_name string,"
        " fill_value double, categories array<string>"
    ),
    "model_categories": "model_version bigint, column_name string, category string, code bigint",
    "model_nodes": (
        "model_version bigint, tree_no bigint, node_no bigint, feature_no bigint,"
        " threshold double, left_no bigint, right_no bigint, leaf_value double, gain double"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table with its declared schema, avoiding schema inference from the footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_customers(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    return read_table(spark, folder, f"{dataset.name}_customers")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not folders.exists(spark, path):
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a job's result to its output directory, overwriting any previous result.

    Returns the table read back from storage, so that downstream use does not recompute it.
    """
    df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def write_tables(
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with `write_table`.

    If building a table triggers Spark jobs, pass a callable so that those also run concurrently.
    """

    def write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), folder, name
        )

    return dict(zip(tables, run_concurrently(partial(write, name) for name in tables)))
