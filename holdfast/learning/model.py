"""A fitted classifier bundled with its feature encoding, for scoring raw customer rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.datasets import Dataset, Field
from holdfast.functions.literals import (
    all_of,
    case_when,
    concat_matching_names,
    quoted,
    text,
)
from holdfast.functions.values import category_code, fill_missing
from holdfast.learning.trees import ZERO_OUTSIDE_CODEGEN, Tree, with_leaf_sums
from holdfast.operators.cleaning import require_fields
from holdfast.operators.encoding import Encoder
from holdfast.operators.frames import with_columns
from holdfast.runtime import MODEL_CATEGORIES, checkpoint, local_table

DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
CLASSIFIERS = (DECISION_TREE, RANDOM_FOREST, BOOSTED_TREES)

# A model's trees are held in memory during scoring, so models with more nodes are rejected.
MAX_NODES = 5_000_000

# Returns the SQL expression for the raw value of a dataset field.
ColumnResolver = Callable[[Dataset, Field], str]


def _resolve_field_column(_: Dataset, field: Field) -> str:
    return quoted(field.column)


@dataclass(frozen=True)
class Signature:
    """A model's input signature: the dataset's features, their fill values and their categories.

    High-cardinality features have an empty list in `categories` and are stored in `category_table`
    instead. In that case, apply `looked_up` before using this class's SQL expressions.
    """

    dataset: Dataset
    fill_values: Mapping[str, float | None]
    categories: Mapping[str, Sequence[str]]
    category_table: DataFrame | None = None

    @classmethod
    def of(cls, encoder: Encoder) -> Signature:
        limit = MODEL_CATEGORIES.of(encoder.categories.sparkSession)
        category_rows = encoder.categories.filter(f"code <= {limit}").collect()
        categories = {column: [] for column in encoder.dataset.text_features}
        for row in sorted(category_rows, key=lambda row: row.code):
            categories[row.column_name].append(row.category)
        category_table = None
        if high_cardinality := {
            column: [] for column, values in categories.items() if len(values) > limit
        }:
            categories_df = encoder.categories.filter(
                f"column_name IN ({', '.join(map(text, high_cardinality))})"
            )
            category_table = checkpoint(
                categories_df.select("column_name", "category", "code")
            )
        return cls(
            encoder.dataset,
            dict(encoder.fill_values),
            categories | high_cardinality,
            category_table,
        )

    def looked_up(
        self, df: DataFrame, resolver: ColumnResolver = _resolve_field_column
    ) -> DataFrame:
        """Join `category_table` to add a code column for each high-cardinality feature."""
        for column, code_column in self._joined_codes.items():
            categories_df = self.category_table.filter(f"column_name = {text(column)}")
            codes_df = categories_df.selectExpr(
                "category AS _category", f"double(code) AS {code_column}"
            )
            value_sql = resolver(self.dataset, self.dataset.field(column))
            join_condition = F.expr(f"{value_sql} = _category")
            df = (
                df.drop(code_column)
                .join(codes_df, join_condition, "left")
                .drop("_category")
            )
        return df

    def encoded(self, resolver: ColumnResolver = _resolve_field_column) -> list[str]:
        """Return the SQL that encodes each feature for the trees; unknown categories become null.

        A numeric feature that was all null in training has no median. No tree splits on it, and
        its fill value defaults to 0.
        """
        codes = self._codes(resolver)
        return [
            (
                codes[field.column]
                if field.is_text
                else fill_missing(
                    resolver(self.dataset, field), self.fill_values[field.column] or 0.0
                )
            )
            for field in self.dataset.feature_fields
        ]

    def is_scorable(self, resolver: ColumnResolver = _resolve_field_column) -> str:
        """Return a SQL predicate that checks every text feature exactly matches a known category."""
        return all_of(f"{code} IS NOT NULL" for code in self._codes(resolver).values())

    def unknown_columns(self) -> str:
        """Return SQL for the comma-separated names of the text features that make a row unscorable."""
        return concat_matching_names(
            {column: f"{code} IS NULL" for column, code in self._codes().items()}
        )

    def encode_text(self, df: DataFrame) -> DataFrame:
        """Replace text features with their category codes and add `unknown_columns`."""
        columns = {**self._codes(), "unknown_columns": self.unknown_columns()}
        return with_columns(self.looked_up(df), **columns).drop(
            *self._joined_codes.values()
        )

    @property
    def _joined_codes(self) -> dict[str, str]:
        """Names of the code columns added by `looked_up`, unique to this signature."""
        if self.category_table is None:
            return {}
        high_cardinality = (
            column for column, values in self.categories.items() if not values
        )
        return {column: f"_code{id(self)}_{column}" for column in high_cardinality}

    def _codes(
        self, resolver: ColumnResolver = _resolve_field_column
    ) -> dict[str, str]:
        return {
            column: category_code(
                resolver(self.dataset, self.dataset.field(column)),
                {
                    category: code
                    for code, category in enumerate(self.categories[column])
                },
            )
            for column in self.dataset.text_features
        } | self._joined_codes


@dataclass(frozen=True)
class Model:
    """A decision tree, random forest or boosted trees classifier.

    The churn probability is the mean of the tree outputs or, for boosted trees, the logistic
    function of their sum. The prediction is 1 if the probability exceeds 0.5.
    """

    classifier: str
    signature: Signature
    trees: tuple[Tree, ...]

    @property
    def dataset(self) -> Dataset:
        return self.signature.dataset

    def score(self, df: DataFrame) -> DataFrame:
        """Set `probability` and `prediction` on raw rows; both are null for unscorable rows."""
        require_fields(df, self.dataset.feature_fields)
        return score_by_case(df, {self.signature.is_scorable(): self})

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total split gain, with its rank in `place`."""
        gains = [0.0] * len(self.dataset.features)
        for tree in self.trees:
            for node in tree:
                if not node.is_leaf:
                    gains[node.feature] += node.gain
        ranking = sorted(range(len(gains)), key=lambda feature_idx: -gains[feature_idx])
        rows = (
            {
                "column_name": self.dataset.features[feature_idx],
                "feature_no": feature_idx,
                "importance": gains[feature_idx] / (sum(gains) or 1),
                "place": rank,
            }
            for rank, feature_idx in enumerate(ranking, start=1)
        )
        schema = "column_name string, feature_no bigint, importance double, place int"
        return local_table(spark, rows, schema)

    def probability(self, leaf_sum: str) -> str:
        if self.classifier == BOOSTED_TREES:
            return f"1 / (1 + exp(-{leaf_sum}))"
        return f"{leaf_sum} / {len(self.trees)}"


def score_by_version(
    df: DataFrame,
    models: Mapping[int, Model],
    resolver: ColumnResolver = _resolve_field_column,
) -> DataFrame:
    """Score each row with the model for its `model_version`; unscorable rows get nulls."""
    models_by_condition = {
        f"model_version = {version} AND {model.signature.is_scorable(resolver)}": model
        for version, model in models.items()
    }
    return score_by_case(df, models_by_condition, resolver)


def score_by_case(
    df: DataFrame,
    models: Mapping[str, Model],
    resolver: ColumnResolver = _resolve_field_column,
) -> DataFrame:
    """Score each row with the model for its first matching condition, in a single pass.

    A condition must match only rows that its model can score. Unmatched rows get a null
    `probability` and `prediction`.
    """
    df = df.drop("probability", "prediction")
    if not models:
        return df.selectExpr(
            "*", "double(NULL) AS probability", "bigint(NULL) AS prediction"
        )
    model_idx_sql = case_when(
        {condition: idx for idx, condition in enumerate(models)}, otherwise=-1
    )
    features = defaultdict(dict)
    forests = {}
    conditions = {}
    probabilities = {}
    joined_df = df
    for model_idx, model in enumerate(models.values()):
        joined_df = model.signature.looked_up(joined_df, resolver)
        is_selected = f"_model = {model_idx}"
        leaf_sum = f"_sum{model_idx}"
        for feature_idx, feature_sql in enumerate(model.signature.encoded(resolver)):
            features[f"_x{feature_idx}"][is_selected] = feature_sql
        forests[leaf_sum], conditions[leaf_sum] = model.trees, is_selected
        probabilities[is_selected] = model.probability(leaf_sum)

    # Non-nullable inputs avoid a null check at every split.
    zero = ZERO_OUTSIDE_CODEGEN if len(models) > 1 else "0D"
    encoded_df = joined_df.selectExpr("*", f"{model_idx_sql} AS _model").selectExpr(
        "*",
        *(
            f"coalesce({case_when(branches)}, {zero}) AS {name}"
            for name, branches in features.items()
        ),
    )
    return with_leaf_sums(encoded_df, list(features), forests, conditions).selectExpr(
        *map(quoted, df.columns),
        f"{case_when(probabilities)} AS probability",
        f"bigint({case_when(probabilities)} > 0.5) AS prediction",
    )
