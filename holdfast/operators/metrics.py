"""Classification metrics. Churn is the positive class.

Rows are first aggregated into the four cells of the confusion matrix; all metrics except ROC AUC
are derived from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.operators.frames import aggregate
from holdfast.operators.ordering import running_totals

N_EVALUATED = "(tp + fp + fn + tn)"
ACCURACY = f"try_divide(tp + tn, {N_EVALUATED})"
# Mean recall over the classes present; equal to accuracy when there is only one class.
BALANCED_ACCURACY = (
    f"coalesce((try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2, {ACCURACY})"
)

_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
_SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count `n_rows`, `tp`, `fp`, `fn` and `tn` for the `prediction` column against a 0/1 label.

    Rows with a null label or prediction count towards `n_rows` only.
    """
    count_exprs = [
        f"count_if({label} = {actual} AND prediction = {predicted}) AS {name}"
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    ]
    return aggregate(df, by, "count(*) AS n_rows", *count_exprs)


def with_accuracy(confusion: DataFrame) -> DataFrame:
    """Add `n_evaluated`, `accuracy` and `balanced_accuracy` to confusion counts."""
    return confusion.selectExpr(
        "*",
        f"{N_EVALUATED} AS n_evaluated",
        f"{ACCURACY} AS accuracy",
        f"{BALANCED_ACCURACY} AS balanced_accuracy",
    )


def confusion_matrix(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows of `actual`, `predicted` and `n`."""
    cells = ", ".join(
        f"{actual}L, {predicted}L, {name}"
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    )
    return confusion.selectExpr(*by, f"stack(4, {cells}) AS (actual, predicted, n)")


def classification_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with 'macro' and 'weighted' averages.

    A metric with a zero denominator is 0.
    """
    class_scores = confusion.filter(f"{N_EVALUATED} > 0").selectExpr(
        *by,
        f"{N_EVALUATED} AS total",
        f"{_class_scores('tn', 'fn', 'fp')} AS stay",
        f"{_class_scores('tp', 'fp', 'fn')} AS go",
    )
    report_rows = {
        "0": ("stay.{0}", "stay.support"),
        "1": ("go.{0}", "go.support"),
        "macro": ("(stay.{0} + go.{0}) / 2", "total"),
        "weighted": (
            "(stay.{0} * stay.support + go.{0} * go.support) / total",
            "total",
        ),
    }
    values = ", ".join(
        f"'{name}', {', '.join(map(score_template.format, _SCORES))}, {support}"
        for name, (score_template, support) in report_rows.items()
    )
    columns = ", ".join(["class_name", *_SCORES, "support"])
    return class_scores.selectExpr(
        *by, f"stack({len(report_rows)}, {values}) AS ({columns})"
    )


def probability_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count positives (`leavers`) and negatives (`stayers`) per `probability`; 0 if it is null."""
    return aggregate(
        df,
        [*by, "probability"],
        f"count_if({label} = 1 AND probability IS NOT NULL) AS leavers",
        f"count_if({label} = 0 AND probability IS NOT NULL) AS stayers",
    )


def ranking_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact `roc_auc`, confusion counts and accuracy metrics from `probability_counts`.

    The AUC is the normalized Mann-Whitney U statistic: each positive scores 1 for every negative
    with a lower probability and 0.5 for every tie.
    """
    cumulative = running_totals(counts, by, ["probability"], {"stayers": "stayers"})
    u_statistic = "sum(leavers * (stayers_before + stayers / 2))"
    return with_accuracy(
        aggregate(
            cumulative,
            by,
            "sum(if(probability > 0.5, leavers, 0)) AS tp",
            "sum(if(probability > 0.5, stayers, 0)) AS fp",
            "sum(if(probability > 0.5, 0, leavers)) AS fn",
            "sum(if(probability > 0.5, 0, stayers)) AS tn",
            f"try_divide({u_statistic}, double(sum(leavers)) * sum(stayers)) AS roc_auc",
        )
    )


def _class_scores(tp: str, fp: str, fn: str) -> str:
    ratios = (
        (tp, f"{tp} + {fp}"),
        (tp, f"{tp} + {fn}"),
        (f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    )
    scores = [
        f"coalesce(try_divide({numerator}, {denominator}), 0D) AS {name}"
        for name, (numerator, denominator) in zip(_SCORES, ratios)
    ]
    return f"struct({', '.join(scores)}, {tp} + {fn} AS support)"
