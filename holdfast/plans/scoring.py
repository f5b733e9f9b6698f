"""Batch scoring and evaluation jobs for registered models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from holdfast.datasets import Dataset
from holdfast.functions.literals import case_when, quoted, text
from holdfast.functions.values import label_code
from holdfast.learning.model import score_by_version
from holdfast.operators import metrics
from holdfast.operators.cleaning import require_fields
from holdfast.operators.frames import union_all, append_null_row, with_columns
from holdfast.operators.requests import rescore
from holdfast.plans.ingestion import merge_delivery
from holdfast.runtime import checkpoint, repartition_if_small, staged
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.latest_records import LatestRecords
from holdfast.sources.tables import write_table, write_tables
from holdfast.tracking.registry import ModelLoadError, ModelRegistry, Version

_VERSION_KEY = ("dataset", "model_version")


def batch_score(
    customers: DataFrame,
    dataset: Dataset,
    registry: ModelRegistry,
    output: str,
    model_version: int | None = None,
) -> dict[str, DataFrame]:
    """Score raw customer records with a registered model version (default: the current one).

    Writes `predictions` with one row per customer. Rows that cannot be scored are also written to
    `unscorable` with the names of the offending columns. The label column is not required.
    """
    version = registry.find(dataset, model_version)
    model = registry.load(version)
    require_fields(
        customers, [*map(dataset.field, dataset.identifiers), *dataset.feature_fields]
    )
    predictions = model.score(customers).selectExpr(
        *dataset.identifiers,
        f"{version.model_version}L AS model_version",
        "probability",
        "prediction",
    )
    unscorable = model.signature.looked_up(customers).filter(
        f"NOT {model.signature.is_scorable()}"
    )
    unscorable = unscorable.selectExpr(
        *map(quoted, customers.columns),
        f"{model.signature.unknown_columns()} AS unknown_columns",
    )
    return write_tables({"predictions": predictions, "unscorable": unscorable}, output)


def score_deliveries(
    deliveries: Deliveries,
    registry: ModelRegistry,
    output: str,
    model_version: int | None = None,
) -> dict[str, DataFrame]:
    """Score new customers directly from delivered files. The label column is not required.

    Each record is written to either `predictions` or `quarantine`. Rejected records and invalid
    files are quarantined with a reason; records the model cannot score get outcome 'unscorable'.
    """
    deliveries, dataset = replace(deliveries, labelled=False), deliveries.dataset
    version = registry.find(dataset, model_version)
    model = registry.load(version)
    is_scorable = model.signature.is_scorable()
    unknown_columns = model.signature.unknown_columns()
    with staged(deliveries.records().drop(dataset.label)) as records:
        validated = with_columns(
            model.signature.looked_up(records),
            outcome=f"if(reason IS NULL AND NOT {is_scorable}, 'unscorable', outcome)",
            reason=f"coalesce(reason, 'unknown_category of ' || {unknown_columns})",
        ).select(*records.columns)
        lineage_columns = [
            name for name in ("file_id", "file_name") if name in records.columns
        ]
        predictions = model.score(validated.filter("outcome = 'ok'")).selectExpr(
            *(
                *lineage_columns,
                *dataset.identifiers,
                f"{version.model_version}L AS model_version",
            ),
            *("probability", "prediction"),
        )
        tables = {
            "predictions": predictions,
            "quarantine": validated.filter("outcome <> 'ok'"),
        }
        written = write_tables(tables, output)
    deliveries.account_for(written["quarantine"])
    return written


def refresh_scores(
    deliveries: Deliveries, registry: ModelRegistry, output: str, job_id: str
) -> DataFrame:
    """Ingest one delivery of monthly extracts and refresh the scores of all customers.

    Writes the delivery's `records` and `quarantine` to `deliveries/<job_id>`, upserts the records
    into `latest_records`, and recomputes all `predictions` from that table with the current model.
    Every step is idempotent, so an interrupted job can safely be rerun.
    """
    dataset = deliveries.dataset
    latest_records = LatestRecords(
        deliveries.spark, dataset, f"{output}/latest_records"
    )
    merge_delivery(deliveries, latest_records, f"{output}/deliveries/{job_id}")
    return batch_score(latest_records.read(), dataset, registry, output)["predictions"]


def evaluate(
    tables: Mapping[Dataset, DataFrame], registry: ModelRegistry, output: str
) -> dict[str, DataFrame]:
    """Evaluate each dataset's current model on its full table.

    Writes `summary` (confusion counts and accuracies) and `classification_report`.
    """
    confusion = checkpoint(
        _confusion_counts(tables, registry, registry.current_of(tables))
    )
    reports = {
        "summary": metrics.with_accuracy(confusion),
        "classification_report": metrics.classification_report(confusion, _VERSION_KEY),
    }
    return write_tables(reports, output)


def compare_versions(
    tables: Mapping[Dataset, DataFrame], registry: ModelRegistry
) -> DataFrame:
    """Evaluate all servable versions on current data; `place` is the accuracy rank per dataset."""
    dataset_numbers = {dataset.number for dataset in tables}
    versions = [
        version for version in registry.servable() if version.dataset in dataset_numbers
    ]
    window_spec = (
        "PARTITION BY dataset ORDER BY accuracy DESC NULLS LAST, model_version DESC"
    )
    version_metrics = metrics.with_accuracy(
        _confusion_counts(tables, registry, versions)
    )
    return version_metrics.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS place"
    )


def evaluate_ranking(
    tables: Mapping[Dataset, DataFrame], registry: ModelRegistry
) -> DataFrame:
    """Compute exact ROC AUC and the other `ranking_metrics` for each dataset's current model."""
    scored = _score_versions(tables, registry, registry.current_of(tables))
    counts = union_all(
        metrics.probability_counts(df, "actual", _VERSION_KEY) for df in scored
    )
    return metrics.ranking_metrics(counts, _VERSION_KEY)


def rescore_log(log: DataFrame, registry: ModelRegistry, output: str) -> DataFrame:
    """Replay the prediction log through the current models and write the `rescored` table."""
    models = registry.load_all(registry.current())
    entries = repartition_if_small(
        log.selectExpr("log_id", "dataset", "prediction AS old_prediction", "payload")
    )
    rescored = rescore(entries, models).selectExpr(
        *("log_id", "dataset", "model_version", "old_prediction"),
        "prediction AS new_prediction",
        "prediction <> old_prediction AS changed",
    )
    return write_table(rescored, output, "rescored")


def _score_versions(
    tables: Mapping[Dataset, DataFrame],
    registry: ModelRegistry,
    versions: Sequence[Version],
) -> Iterator[DataFrame]:
    """Score each dataset with all its versions in a single scan, keeping the label as `actual`.

    One null placeholder row is added per version, so it is reported even if the table is empty.
    """
    models = registry.load_all(versions)
    for dataset, customers in tables.items():
        dataset_models = {
            v: model for v, model in models.items() if model.dataset == dataset
        }
        if not dataset_models:
            raise ModelLoadError(
                f"{registry.folder} has no version for the {dataset.name} dataset"
            )
        require_fields(
            customers, [*dataset.feature_fields, dataset.field(dataset.label)]
        )
        label_expr = label_code(dataset.label, dataset.field(dataset.label).type)
        df = customers.selectExpr(f"{label_expr} AS actual", *dataset.features)
        df = append_null_row(
            repartition_if_small(df) if len(dataset_models) > 1 else df
        ).selectExpr(
            "*",
            f"{dataset.number}L AS dataset",
            f"explode(array({', '.join(f'{v}L' for v in dataset_models)})) AS model_version",
        )
        yield score_by_version(df, dataset_models)


def _confusion_counts(
    tables: Mapping[Dataset, DataFrame],
    registry: ModelRegistry,
    versions: Sequence[Version],
) -> DataFrame:
    scored = _score_versions(tables, registry, versions)
    counts = union_all(
        metrics.confusion_counts(df, "actual", _VERSION_KEY) for df in scored
    )
    classifiers = {
        f"model_version = {v.model_version}": text(v.classifier) for v in versions
    }
    return with_columns(counts, n_rows="n_rows - 1", classifier=case_when(classifiers))
