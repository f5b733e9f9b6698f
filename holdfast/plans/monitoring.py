"""Jobs that compare the prediction log with a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.datasets import SHOP, TELCO, Dataset
from holdfast.functions.literals import text, string_array
from holdfast.learning.model import Model
from holdfast.operators import drift
from holdfast.operators.distributions import histogram
from holdfast.operators.frames import aggregate, union_all
from holdfast.operators.frequencies import merge_counts, value_counts
from holdfast.operators.sampling import DEFAULT_SEED, redraw
from holdfast.operators.statistics import sort_values, summarize
from holdfast.runtime import checkpoint
from holdfast.sources.payloads import log_entries
from holdfast.sources.tables import write_table, write_tables
from holdfast.tracking.registry import ModelRegistry

# Default features for which a drift check builds histograms.
CHARTED_FEATURES = {
    SHOP.name: ("cashback_amount", "satisfaction_score"),
    TELCO.name: ("monthly_charges", "tenure"),
}
# Category codes sampled by the sensitivity experiment; each element is equally likely.
SKEWED_CODES = (0, 0, 0, 1)
HISTOGRAM_BINS = 30


def feature_counts(
    customers: DataFrame, log: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Compute feature `paired_counts`, with `customers` as baseline and `log` as current data."""
    return drift.paired_counts(
        customers, log_entries(log, dataset, columns, keep=()), columns
    )


def feature_and_prediction_counts(
    customers: DataFrame,
    log: DataFrame,
    model: Model,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Compute `feature_counts` plus paired counts of baseline and logged predictions."""
    features = model.dataset.features if features is None else features
    entries = log_entries(log, model.dataset, features)
    return drift.paired_counts(
        model.score(customers), entries, [*features, "prediction"]
    )


def check_drift(
    customers: DataFrame,
    log: DataFrame,
    dataset: Dataset,
    registry: ModelRegistry,
    output: str,
    charted_features: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Test all features and the prediction for drift, scanning the baseline and the log once each.

    Writes the `scores` of all columns, baseline and current `profiles`, paired `histograms` of
    `charted_features` and `prediction_difference`. With an empty log, every column is 'UNSCORED'.
    """
    counts = checkpoint(
        feature_and_prediction_counts(
            customers, log, registry.load(registry.find(dataset))
        )
    )
    charted_features = (
        CHARTED_FEATURES.get(dataset.name, ())
        if charted_features is None
        else charted_features
    )
    histogram_counts = counts.filter(
        f"array_contains({string_array(charted_features)}, column_name)"
    )
    prediction_counts = counts.filter("column_name = 'prediction'")
    reports = {
        "scores": lambda: drift.drift_report(counts),
        "profiles": lambda: drift.side_profiles(counts),
        "histograms": histogram(
            histogram_counts, HISTOGRAM_BINS, weights=drift.SIDE_COUNTS
        ),
        "prediction_difference": drift.frequency_difference(prediction_counts),
    }
    return write_tables(reports, output)


def write_drift_report(
    customers: DataFrame,
    log: DataFrame,
    dataset: Dataset,
    registry: ModelRegistry,
    output: str,
) -> DataFrame:
    """Write `drift_report`, with a baseline/current comparison and drift category per column."""
    counts = feature_and_prediction_counts(
        customers, log, registry.load(registry.find(dataset))
    )
    return write_table(drift.drift_report(counts), output, "drift_report")


def profile_log(log: DataFrame, dataset: Dataset, output: str) -> DataFrame:
    """Write the exact `profile` of a dataset's log entries. IDs are counted but not averaged."""
    columns = [dataset.key, *dataset.features]
    counts = value_counts(
        log_entries(log, dataset, columns), [*columns, "prediction"]
    ).selectExpr(
        "* EXCEPT (number)",
        f"if(column_name = {text(dataset.key)}, NULL, number) AS number",
    )
    return write_table(summarize(sort_values(counts)), output, "profile")


def measure_sensitivity(
    customers: DataFrame,
    log: DataFrame,
    dataset: Dataset,
    registry: ModelRegistry,
    output: str,
    feature: str = "gender",
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Resample a text feature in the baseline, rescore, and compare the drift before and after.

    The feature itself should drift; whether the prediction also drifts shows how much the model
    depends on it. Writes `sensitivity` and the feature's `value_counts` at both stages. Only the
    feature and the prediction are counted a second time.
    """
    model = registry.load(registry.find(dataset))
    categories = model.signature.categories.get(feature, ())
    if len(categories) <= max(SKEWED_CODES):
        raise ValueError(
            f"{feature} is not a text feature with at least two categories"
        )
    choices = [text(categories[code]) for code in SKEWED_CODES]
    resampled_df = model.score(redraw(customers, feature, choices, dataset.key, seed))

    resampled_counts = value_counts(
        resampled_df, [feature, "prediction"], weights={"n_redrawn": "1"}
    )
    all_counts = union_all(
        [feature_and_prediction_counts(customers, log, model), resampled_counts]
    )
    stage_counts = checkpoint(
        merge_counts(all_counts, [*drift.SIDE_COUNTS, "n_redrawn"])
    ).selectExpr(
        "* EXCEPT (n_baseline, n_redrawn)",
        "stack(2, 'before', n_baseline, 'after', n_redrawn) AS (stage, n_baseline)",
    )
    stage_counts = stage_counts.filter(
        f"stage = 'before' OR column_name IN ({text(feature)}, 'prediction')"
    )

    # A column without an 'after' stage is unchanged, so its 'before' result is used for both.
    sensitivity = aggregate(
        drift.drift_report(stage_counts, ["stage"]),
        ["column_name"],
        *(
            f"max_by({name}, stage = '{stage}') AS {name}_{stage}"
            for stage in ("before", "after")
            for name in ("statistic", "category")
        ),
    )
    feature_values = stage_counts.filter(
        f"column_name = {text(feature)} AND n_baseline > 0"
    )
    tables = {
        "sensitivity": sensitivity,
        "value_counts": feature_values.selectExpr("stage", "item", "n_baseline AS n"),
    }
    return write_tables(tables, output)
