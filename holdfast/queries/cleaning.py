"""Queries that clean and encode the customer tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import SHOP, TELCO, Dataset
from holdfast.functions.literals import text
from holdfast.operators import cleaning, statistics
from holdfast.operators.encoding import Encoder
from holdfast.operators.frequencies import value_counts
from holdfast.operators.sketches import estimate_cleaning_statistics
from holdfast.plans import preparation, undeclared
from holdfast.queries.common import per_dataset, shop_workbooks, telco_files
from holdfast.runtime import local_table, scratch_folder
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.tables import read_customers, table_path
from holdfast.tracking.registry import ModelRegistry

_UNDECLARED_SCHEMA = "file_id bigint, line_no bigint, churn bigint, feature_types string, features array<double>"


def prepare_shop_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the numeric training table from the shop workbooks."""
    output = scratch_folder(spark, "prepare")
    return preparation.prepare_dataset(shop_workbooks(spark, folder), output)[
        "training"
    ]


def prepare_telco_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the numeric training table from the telco CSV files, removing tenure outliers."""
    deliveries = telco_files(spark, folder)
    output = scratch_folder(spark, "prepare")
    return preparation.prepare_dataset(deliveries, output, remove_outliers=True)[
        "training"
    ]


def prepare_undeclared_csv(
    spark: SparkSession,
    folder: str,
    label: str = "Churn",
    identifiers: Collection[str] = ("CustomerID", "customerID", "UpdatedAt"),
) -> DataFrame:
    """Build the training table from the telco CSV files using schema inference.

    Returns an empty DataFrame if the header lacks the label or has no features.
    """
    input_path = table_path(folder, "telco_files")
    output = scratch_folder(spark, "prepare")
    try:
        tables = undeclared.prepare_with_inferred_schema(
            spark, input_path, label, identifiers, output
        )
    except cleaning.SchemaError:
        return local_table(spark, [], _UNDECLARED_SCHEMA)
    features = sorted(tables["fields"].filter("role IN ('numeric', 'text')").collect())
    feature_types = text(",".join(feature.type for feature in features))
    return tables["training"].selectExpr(
        "file_id",
        "line_no",
        "label AS churn",
        f"{feature_types} AS feature_types",
        "features",
    )


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Build the numeric training table from the typed shop table, removing tenure outliers."""
    deliveries = Deliveries(spark, SHOP, table_path(folder, "shop_customers"))
    output = scratch_folder(spark, "prepare")
    return preparation.prepare_dataset(deliveries, output, remove_outliers=True)[
        "training"
    ]


def label_to_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the telco label as 0 or 1, keeping the raw text and flagging unrecognized values."""
    labels = read_customers(spark, folder, TELCO).selectExpr(
        *TELCO.identifiers, "churn AS churn_text", "churn"
    )
    return cleaning.encode_binary_label(labels, "churn").selectExpr(
        "*", "churn IS NOT NULL AS is_valid"
    )


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in the numeric shop features with each column's exact median."""
    df = read_customers(spark, folder, SHOP).selectExpr(
        SHOP.key, *SHOP.numeric_features
    )
    return cleaning.impute_missing(
        df, cleaning.compute_medians(df, SHOP.numeric_features), "n_filled"
    )


def iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outlier bounds per numeric feature from quartiles and from 5th/95th percentiles."""
    counts = per_dataset(
        spark, folder, lambda df, d: value_counts(df, d.numeric_features)
    )
    sorted_values = statistics.sort_values(counts, ["dataset"])
    return statistics.quantile_bounds(
        sorted_values, low_percents=(25, 5), by=["dataset"]
    )


def sigma_bounds(spark: SparkSession, folder: str, factor: float = 6.0) -> DataFrame:
    """Compute outlier bounds per numeric feature at `factor` standard deviations from the mean."""
    return per_dataset(
        spark,
        folder,
        lambda df, d: statistics.sigma_bounds(df, d.numeric_features, factor),
    )


def approx_cleaning_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and outlier bounds of each numeric feature in bounded memory."""
    return per_dataset(
        spark,
        folder,
        lambda df, d: estimate_cleaning_statistics(df, d.numeric_features),
    )


def outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out shop customers whose tenure is an outlier after imputation."""
    customers = read_customers(spark, folder, SHOP)
    inliers = preparation.filter_outliers(
        customers, SHOP, scratch_folder(spark, "outliers")
    )
    return inliers.select("customer_id", "churn", "tenure", "was_filled")


def row_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that cleaning retains in each dataset, and the dropped rows by reason."""
    return per_dataset(spark, folder, cleaning.row_retention)


def ordinal_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload each dataset's encoder, and return its ordinal category codes."""

    def fit_category_codes(customers: DataFrame, dataset: Dataset) -> DataFrame:
        output = scratch_folder(spark, f"{dataset.name}-encoder")
        preparation.save_encoder(Encoder.fit(customers, dataset), output)
        return preparation.load_encoder(spark, dataset, output).categories.drop("n")

    return per_dataset(spark, folder, fit_category_codes)


def ordinal_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Encode telco text features with the current model's codes, flagging unknown categories."""
    registry = ModelRegistry(spark, folder)
    (signature,) = registry.signatures([registry.find(TELCO)]).values()
    customers = read_customers(spark, folder, TELCO)
    return signature.encode_text(
        customers.selectExpr(*TELCO.identifiers, *TELCO.text_features)
    )


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each shop customer's imputed and encoded features into a single array."""
    customers = read_customers(spark, folder, SHOP)
    return preparation.build_feature_matrix(
        customers, SHOP, scratch_folder(spark, "matrix")
    )
