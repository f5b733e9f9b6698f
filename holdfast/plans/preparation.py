"""Jobs that transform raw customer records into training data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import Dataset
from holdfast.functions.literals import string_array
from holdfast.functions.values import label_code
from holdfast.operators.cleaning import (
    encode_binary_label,
    drop_outliers,
    compute_outlier_fences,
    require_fields,
    drop_null_text,
)
from holdfast.operators.encoding import (
    CATEGORIES_SCHEMA,
    FILL_VALUES_SCHEMA,
    Encoder,
    feature_matrix,
    fit_categories,
)
from holdfast.operators.frames import aggregate, union_all
from holdfast.operators.profiling import missing_report
from holdfast.operators.sampling import Split
from holdfast.plans.ingestion import export_dictionary
from holdfast.runtime import run_concurrently, staged
from holdfast.sources.csv_files import export_customers
from holdfast.sources.deliveries import Deliveries, reject
from holdfast.sources.tables import write_table, write_tables


def prepare_dataset(
    deliveries: Deliveries, output: str, remove_outliers: bool = False
) -> dict[str, DataFrame]:
    """Clean and encode a dataset's deliveries.

    Writes the numeric `training` table, the `encoder` for later scoring, the `quarantine` with a
    reason for every rejection, and the reports `missing_values` and `retention`. Workbooks
    are also exported as `data_csv` and `dictionary_csv`.

    Medians are computed before outlier removal, and categories are fitted after it.
    """
    dataset = deliveries.dataset
    with staged(deliveries.training_records()) as records:
        valid_df = records.filter("outcome = 'ok'").select(*dataset.columns)
        if remove_outliers:
            fences = compute_outlier_fences(valid_df, dataset.numeric_features)
            is_inlier = fences[dataset.outlier_column].inside
            clean_df, outcomes = valid_df.filter(is_inlier), reject(
                records, f"if({is_inlier}, NULL, 'outlier')"
            )
            fill_values = {
                column: bounds.fill_value for column, bounds in fences.items()
            }
            encoder = Encoder(
                dataset, fill_values, fit_categories(clean_df, dataset.text_features)
            )
        else:
            clean_df, outcomes, encoder = (
                valid_df,
                records,
                Encoder.fit(valid_df, dataset),
            )

        extra_id_columns = [name for name in dataset.identifiers if name != dataset.key]
        tables = {
            "training": encoder.transform(
                encode_binary_label(clean_df, dataset.label)
            ).drop(*extra_id_columns),
            "quarantine": outcomes.filter("outcome <> 'ok'"),
            "missing_values": missing_report(valid_df),
            "retention": _summarize_retention(outcomes),
        }
        actions = [
            partial(write_tables, tables, output),
            partial(save_encoder, encoder, output),
        ]
        if deliveries.are_workbooks:
            parsed_df = records.filter("outcome IN ('ok', 'bad_record')")
            actions.append(
                partial(export_customers, parsed_df, dataset, output, "data_csv")
            )
            actions.append(partial(export_dictionary, deliveries, output))
        written_tables = run_concurrently(actions)[0]
    deliveries.account_for(written_tables["quarantine"])
    return written_tables


def filter_outliers(customers: DataFrame, dataset: Dataset, output: str) -> DataFrame:
    """Drop outliers and write the remaining customers, with all columns, to the `kept` table."""
    return write_table(drop_outliers(customers, dataset.outlier_column), output, "kept")


def save_encoder(encoder: Encoder, output: str) -> None:
    """Save an encoder's categories and fill values in the `encoder` subdirectory."""
    write_tables(encoder.tables(), f"{output}/encoder")


def load_encoder(spark: SparkSession, dataset: Dataset, output: str) -> Encoder:
    """Load the encoder saved in a job's output directory."""
    fill_values = spark.read.schema(FILL_VALUES_SCHEMA).parquet(
        f"{output}/encoder/fill_values"
    )
    categories = spark.read.schema(CATEGORIES_SCHEMA).parquet(
        f"{output}/encoder/categories"
    )
    return Encoder(dataset, dict(fill_values.collect()), categories)


def build_feature_matrix(
    customers: DataFrame, dataset: Dataset, output: str
) -> DataFrame:
    """Write the model-ready `matrix`, and its `feature_names` in array order.

    A valid label is not required; invalid labels become null.
    """
    require_fields(customers, dataset.fields)
    valid_df = drop_null_text(customers, dataset)
    label_expr = f"{label_code(dataset.label, dataset.field(dataset.label).type)} AS {dataset.label}"
    encoded_df = Encoder.fit(valid_df, dataset).transform(valid_df)
    names_query = f"SELECT posexplode({string_array(dataset.features)}) AS (feature_no, column_name)"
    tables = {
        "matrix": feature_matrix(encoded_df, dataset, dataset.key, label_expr),
        "feature_names": customers.sparkSession.sql(names_query),
    }
    return write_tables(tables, output)["matrix"]


def write_split(split: Split, output: str) -> DataFrame:
    """Write the `train` and `test` sets with all their columns. Returns all rows of the split."""
    subsets = {name: split.subset(name).drop("draw") for name in ("train", "test")}
    return union_all(
        [*write_tables(subsets, output).values(), split.subset("unused").drop("draw")]
    )


def _summarize_retention(outcomes: DataFrame) -> DataFrame:
    """Compute counts and row percentages by outcome and reason. Percentages exclude bad files."""
    counts = aggregate(outcomes, ["outcome", "reason"], "count(*) AS n")
    n_rows = "if(outcome = 'bad_file', NULL, n)"
    return counts.selectExpr(
        "*", f"100D * {n_rows} / sum({n_rows}) OVER () AS percent_of_rows"
    )
