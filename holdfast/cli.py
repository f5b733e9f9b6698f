"""Customer-retention jobs on Spark. Accepts any path that Spark can read and write."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import find_dataset
from holdfast.learning.model import CLASSIFIERS
from holdfast.learning.search import TUNING_METRICS
from holdfast.operators.cleaning import SchemaError
from holdfast.operators.drift import drifted_columns
from holdfast.plans import (
    exploration,
    ingestion,
    monitoring,
    preparation,
    promotion,
    retraining,
    scoring,
    training,
    undeclared,
)
from holdfast.plans.daily_profiles import DailyProfiles
from holdfast.plans.sweep import Sweep
from holdfast.queries.catalog import all_queries
from holdfast.runtime import build_session
from holdfast.sources.csv_files import export_customers
from holdfast.sources.deliveries import Deliveries, DeliveryError
from holdfast.sources.latest_records import LatestRecords
from holdfast.sources.tables import SCHEMAS, read_if_present, read_table, write_table
from holdfast.streaming import log as log_jobs
from holdfast.streaming import serving
from holdfast.streaming.job import StreamJob
from holdfast.tracking.registry import ModelLoadError, ModelRegistry
from holdfast.tracking.workspace import Workspace

_SHOWN_ROWS = 50
_SWEEP = Sweep()
_BALANCING = {"no": (False,), "yes": (True,), "both": (False, True)}

_OPTIONS = {
    "dataset": {"required": True, "type": find_dataset, "help": "shop or telco"},
    "input": {
        "required": True,
        "help": "a folder of delivered files, or a Parquet table",
    },
    "output": {"required": True, "help": "the folder that receives the job's tables"},
    "log": {"required": True, "help": "the prediction log"},
    "registry": {
        "required": True,
        "help": "the model registry, such as WORKSPACE/registry",
    },
    "workspace": {
        "required": True,
        "help": "the folder with the runs and the registry",
    },
    "job-id": {
        "required": True,
        "help": "names this job; give it again to resume after a stop",
    },
    "source": {"required": True, "help": "the folder in which Parquet files arrive"},
    "data": {
        "required": True,
        "help": "a folder with the tables, each as NAME.parquet",
    },
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "label": {
        "required": True,
        "help": "the field that tells who left, as No/Yes or 0/1",
    },
    "ids": {"nargs": "*", "default": (), "help": "further fields that are no features"},
    "format": {"choices": ("csv", "json"), "default": "csv"},
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of catching up"
    },
    "max-files": {"type": int, "help": "the most files in one micro-batch"},
    "refresh": {
        "action": "store_true",
        "help": "take up new model versions while running",
    },
    "remove-outliers": {
        "action": "store_true",
        "help": "leave out rows with an outlying tenure",
    },
    "model-version": {
        "type": int,
        "help": "the version to use instead of the current one",
    },
    "feature": {"default": "gender", "help": "the text feature to redraw"},
    "day": {
        "type": date.fromisoformat,
        "help": "the only day to profile, as YYYY-MM-DD",
    },
    "classifiers": {
        "nargs": "+",
        "choices": CLASSIFIERS,
        "default": _SWEEP.classifiers,
    },
    "metrics": {"nargs": "+", "choices": TUNING_METRICS, "default": _SWEEP.metrics},
    "folds": {"nargs": "+", "type": int, "default": _SWEEP.fold_counts},
    "balance": {
        "choices": _BALANCING,
        "default": "no",
        "help": "undersample the larger class",
    },
    "grids": {
        "type": json.loads,
        "default": {},
        "help": "JSON: classifier, parameter, values",
    },
    "bins": {
        "type": int,
        "default": _SWEEP.bins,
        "help": "per feature, for forests and boosting",
    },
    "test-share": {"type": float, "default": _SWEEP.test_share},
    "seed": {"type": int, "default": _SWEEP.seed},
}
_SWEEP_OPTIONS = "classifiers metrics folds balance grids test-share seed bins"
_STREAM_OPTIONS = "source output every max-files"

# A command returns either a DataFrame to display or a streaming job to run.
Command = Callable[[SparkSession, Namespace], DataFrame | StreamJob]
_COMMANDS: dict[Command, list[str]] = {}


def _register_command(options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options.split()
        return command

    return register


@_register_command("dataset input output")
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest source files into a typed table and quarantine invalid records."""
    deliveries = _load_deliveries(spark, args)
    quarantine_df = ingestion.ingest(deliveries, args.output)["quarantine"]
    deliveries.account_for(quarantine_df)
    return quarantine_df.groupBy("outcome", "reason").count()


@_register_command("dataset input output format")
def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export customers as CSV files or as JSON Lines request payloads."""
    customers = _customers(spark, args)
    if args.format == "json":
        return (
            ingestion.export_payloads(customers, args.dataset, args.output)
            .groupBy()
            .count()
        )
    return (
        export_customers(customers, args.dataset, args.output, "data_csv")
        .groupBy()
        .count()
    )


@_register_command("dataset input output")
def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a monthly extract into the table of latest customer records."""
    latest = LatestRecords(spark, args.dataset, f"{args.output}/latest_records")
    ingestion.merge_delivery(
        _load_deliveries(spark, args), latest, f"{args.output}/last_delivery"
    )
    return latest.read().groupBy("updated_at").count()


@_register_command("dataset input output remove-outliers")
def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and encode customer records into a numeric training table."""
    deliveries = _load_deliveries(spark, args)
    return preparation.prepare_dataset(deliveries, args.output, args.remove_outliers)[
        "retention"
    ]


@_register_command("input label ids output")
def prepare_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert arbitrary CSV files into a numeric training table, inferring their schema."""
    tables = undeclared.prepare_with_inferred_schema(
        spark, args.input, args.label, args.ids, args.output
    )
    return tables["fields"].orderBy("field_no").select("name", "type", "role")


@_register_command("dataset input output")
def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the exploratory data analysis reports."""
    return exploration.explore(_customers(spark, args), args.dataset, args.output)[
        "class_contrast"
    ]


@_register_command(f"dataset input workspace job-id {_SWEEP_OPTIONS}")
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune classifiers, log the runs and publish the best model."""
    sweep_axes = (args.classifiers, args.metrics, args.folds, _BALANCING[args.balance])
    sweep = Sweep(*sweep_axes, args.grids, args.test_share, args.seed, args.bins)
    deliveries = _load_deliveries(spark, args)
    result = training.train_and_register(deliveries, args.workspace, args.job_id, sweep)
    return result.reports["accuracy"]


@_register_command("workspace job-id")
def promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register each dataset's best run to date as the next model version."""
    workspace = Workspace(spark, args.workspace)
    return promotion.promote_best_runs(
        *workspace.run_log.tables(),
        workspace.registry,
        args.job_id,
        workspace.run_models,
    )


@_register_command("workspace log")
def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the active models and the size and age of the prediction log."""
    workspace = Workspace(spark, args.workspace)
    versions = read_table(spark, workspace.registry.folder, "model_versions")
    versions = versions.filter("model_size_bytes <> 0")
    return promotion.service_status(
        versions, *workspace.run_log.tables(), _read_prediction_log(spark, args)
    )


@_register_command("dataset input registry output model-version")
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score customers with a registered model. Labels are not required."""
    deliveries = _load_deliveries(spark, args)
    scoring_args = (_registry(spark, args), args.output, args.model_version)
    if deliveries.are_files:
        tables = scoring.score_deliveries(deliveries, *scoring_args)
    else:
        tables = scoring.batch_score(
            deliveries.customers(), args.dataset, *scoring_args
        )
    return tables["predictions"].groupBy("model_version", "prediction").count()


@_register_command("dataset input registry output job-id")
def refresh_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a delivery into the latest customer records and rescore all customers."""
    deliveries = _load_deliveries(spark, args)
    registry = _registry(spark, args)
    scores = scoring.refresh_scores(deliveries, registry, args.output, args.job_id)
    return scores.groupBy("model_version", "prediction").count()


@_register_command("dataset input registry output")
def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the current model on labelled customers."""
    tables = {args.dataset: _customers(spark, args)}
    return scoring.evaluate(tables, _registry(spark, args), args.output)["summary"]


@_register_command("dataset input registry")
def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank all versions of a dataset's model on labelled customers."""
    return scoring.compare_versions(
        {args.dataset: _customers(spark, args)}, _registry(spark, args)
    )


@_register_command("log registry output")
def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the prediction log through the current models."""
    rescored_df = scoring.rescore_log(
        _read_prediction_log(spark, args), _registry(spark, args), args.output
    )
    return rescored_df.groupBy("dataset", "changed").count()


@_register_command("dataset input log registry output")
def check_drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the prediction log with the training data and list the drifted columns."""
    reference_and_log = (
        _customers(spark, args, labelled=False),
        _read_prediction_log(spark, args),
    )
    reports = monitoring.check_drift(
        *reference_and_log, args.dataset, _registry(spark, args), args.output
    )
    return drifted_columns(reports["scores"]).select(
        "column_name", "statistic", "category"
    )


@_register_command("dataset input log registry output feature seed")
def sensitivity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resample a feature and check whether that causes prediction drift."""
    reference_and_log = (
        _customers(spark, args, labelled=False),
        _read_prediction_log(spark, args),
    )
    return monitoring.measure_sensitivity(
        *reference_and_log,
        args.dataset,
        _registry(spark, args),
        args.output,
        args.feature,
        args.seed,
    )["sensitivity"]


@_register_command("dataset input log workspace job-id")
def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and publish a new model version if the logged features have drifted."""
    tables = {args.dataset: _customers(spark, args)}
    workspace = Workspace(spark, args.workspace)
    return retraining.retrain_on_drift(
        tables, _read_prediction_log(spark, args), workspace, args.job_id
    )


@_register_command("dataset log output day")
def profile_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store daily sketch-based profiles of the prediction log and show the weekly rollup."""
    columns = [args.dataset.key, *args.dataset.features]
    profiles = DailyProfiles(spark, args.dataset, columns, args.output)
    profiles.update(_read_prediction_log(spark, args), args.day)
    return profiles.weekly().orderBy(
        ["week_start", "column_name"], ascending=[False, True]
    )


@_register_command(f"{_STREAM_OPTIONS} registry refresh")
def serve(spark: SparkSession, args: Namespace) -> StreamJob:
    """Streaming: score incoming requests, logging or rejecting each one."""
    return serving.ScoringService(
        spark, _registry(spark, args), args.output, args.refresh
    )


@_register_command(_STREAM_OPTIONS)
def route(spark: SparkSession, args: Namespace) -> StreamJob:
    """Streaming: partition scoring requests by target model."""
    return serving.RequestRouter(spark, args.output)


@_register_command(f"{_STREAM_OPTIONS} registry")
def collect_rejects(spark: SparkSession, args: Namespace) -> StreamJob:
    """Streaming: collect the requests that no model accepts."""
    return serving.RejectCollector(spark, _registry(spark, args), args.output)


@_register_command(f"{_STREAM_OPTIONS} registry")
def hourly_traffic(spark: SparkSession, args: Namespace) -> StreamJob:
    """Streaming: count requests and predicted churners per hour."""
    return serving.HourlyTraffic(spark, _registry(spark, args), args.output)


@_register_command(_STREAM_OPTIONS)
def archive_log(spark: SparkSession, args: Namespace) -> StreamJob:
    """Streaming: archive log entries to a table partitioned by dataset and day."""
    return log_jobs.LogArchive(spark, args.output)


@_register_command(_STREAM_OPTIONS)
def log_status(spark: SparkSession, args: Namespace) -> StreamJob:
    """Streaming: maintain a running count of log entries."""
    return log_jobs.LogStatus(spark, args.output)


@_register_command(_STREAM_OPTIONS)
def latest_predictions(spark: SparkSession, args: Namespace) -> StreamJob:
    """Streaming: maintain the latest prediction for each customer."""
    return log_jobs.LatestPredictions(spark, args.output)


@_register_command(f"{_STREAM_OPTIONS} dataset input")
def daily_drift(spark: SparkSession, args: Namespace) -> StreamJob:
    """Streaming: test each day's log entries for drift."""
    customers = _customers(spark, args, labelled=False)
    return log_jobs.DailyDrift(spark, customers, args.dataset, args.output)


@_register_command("name data output")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of tables and save the result under the query name."""
    return write_table(
        all_queries()[args.name](spark, args.data), args.output, args.name
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = args.command(build_session(f"holdfast {args.command.__name__}"), args)
    except (DeliveryError, FileNotFoundError, ModelLoadError, SchemaError) as error:
        parser.exit(1, f"holdfast: {error}\n")
    if isinstance(result, StreamJob):
        result.start(args.source, args.every, args.max_files).awaitTermination()
        result = result.read().drop("payload")
    result.show(_SHOWN_ROWS, truncate=False)


def _load_deliveries(
    spark: SparkSession, args: Namespace, labelled: bool = True
) -> Deliveries:
    return Deliveries(spark, args.dataset, args.input, labelled)


def _customers(
    spark: SparkSession, args: Namespace, labelled: bool = True
) -> DataFrame:
    return _load_deliveries(spark, args, labelled).customers(vars(args).get("output"))


def _read_prediction_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_if_present(spark, args.log, SCHEMAS["prediction_log"])


def _registry(spark: SparkSession, args: Namespace) -> ModelRegistry:
    return ModelRegistry(spark, args.registry)
