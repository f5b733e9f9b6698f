"""Convert raw customer records into numeric training examples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.datasets import Dataset
from holdfast.learning.model import Model, Signature
from holdfast.operators.cleaning import require_fields, filter_trainable
from holdfast.operators.encoding import Encoder
from holdfast.operators.metrics import confusion_counts, with_accuracy
from holdfast.operators.sampling import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    Split,
    balanced_split,
    holdout_split,
    stratified_folds,
    with_random_draw,
)
from holdfast.runtime import materialize, repartition_if_small


@dataclass(frozen=True)
class TrainingSet:
    """A train/test split of the valid customer records and the encoding fitted on them."""

    split: Split
    signature: Signature
    test_share: float
    balance: bool
    seed: int

    @classmethod
    def prepare(
        cls,
        customers: DataFrame,
        dataset: Dataset,
        test_share: float = DEFAULT_TEST_SHARE,
        balance: bool = False,
        seed: int = DEFAULT_SEED,
    ) -> TrainingSet:
        """Split the trainable rows and fit the encoder, computing medians on training rows only.

        Subset sizes are exact even when ids are duplicated or missing.
        """
        require_fields(
            customers, [*dataset.feature_fields, dataset.field(dataset.label)]
        )
        trainable_df = filter_trainable(customers, dataset)
        if _is_unique_key(trainable_df, dataset.key):
            sampling_df = with_random_draw(trainable_df, dataset.key, seed)
        else:
            sampling_df = materialize(with_random_draw(trainable_df, None, seed))
        if balance:
            split = balanced_split(sampling_df, dataset.label, test_share)
        else:
            split = holdout_split(sampling_df, test_share)
        encoder = Encoder.fit(split.rows, dataset, medians_of="subset = 'train'")
        return cls(split, Signature.of(encoder), test_share, balance, seed)

    @property
    def dataset(self) -> Dataset:
        return self.signature.dataset

    @property
    def inputs(self) -> list[str]:
        """The names of the encoded feature columns in `examples`."""
        return [f"x{i}" for i in range(len(self.dataset.features))]

    @property
    def settings(self) -> dict[str, object]:
        """The split settings and row counts, keyed by their names in the run log."""
        return {
            "dataset": self.dataset.number,
            "test_size": self.test_share,
            "balance": self.balance,
            "seed": self.seed,
            "n_train": self.split.n_train,
            "n_test": self.split.n_test,
        }

    def require_rows(self) -> None:
        """Raise ValueError if there are no training rows, so an empty model is never published."""
        if self.split.n_train == 0:
            raise ValueError(f"the {self.dataset.name} dataset has no rows to train on")

    def examples(self, num_folds: int | None = None) -> DataFrame:
        """Return training rows as `inputs`, `label`, `draw` and `fold` (0 without `num_folds`)."""
        train_df = self.split.subset("train")
        if num_folds is None:
            train_df = train_df.selectExpr("*", "0 AS fold")
        else:
            train_df = stratified_folds(train_df, self.dataset.label, num_folds)
        train_df = self.signature.looked_up(train_df)
        feature_exprs = [
            f"{sql} AS {name}"
            for name, sql in zip(self.inputs, self.signature.encoded())
        ]
        return repartition_if_small(
            train_df.selectExpr(
                *feature_exprs, f"{self.dataset.label} AS label", "draw", "fold"
            )
        )

    def measure(self, model: Model) -> dict[str, float | None]:
        """Compute a model's `training_accuracy`, `test_accuracy` and `test_balanced_accuracy`."""
        counts = confusion_counts(
            model.score(self.split.rows), self.dataset.label, ["subset"]
        )
        metrics_by_subset = {row.subset: row for row in with_accuracy(counts).collect()}
        train_metrics = metrics_by_subset.get("train")
        test_metrics = metrics_by_subset.get("test")
        return {
            "training_accuracy": train_metrics.accuracy if train_metrics else None,
            "test_accuracy": test_metrics.accuracy if test_metrics else None,
            "test_balanced_accuracy": (
                test_metrics.balanced_accuracy if test_metrics else None
            ),
        }


def _is_unique_key(df: DataFrame, key: str) -> bool:
    return (
        key in df.columns
        and df.selectExpr(f"count(DISTINCT {key}) = count(*)").first()[0]
    )
