"""Feature encoding: median imputation for numbers and ordinal encoding for sorted strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.datasets import Dataset
from holdfast.functions.literals import quoted, text
from holdfast.functions.values import category_code
from holdfast.operators.cleaning import impute_missing
from holdfast.operators.frames import aggregate, with_columns
from holdfast.operators.frequencies import value_counts
from holdfast.operators.statistics import quantile, sort_values
from holdfast.runtime import INLINE_CATEGORIES, local_table

CATEGORIES_SCHEMA = "column_name string, category string, code bigint, n bigint"
FILL_VALUES_SCHEMA = "column_name string, fill_value double"


@dataclass(frozen=True)
class Encoder:
    """Fill values and category codes fitted on a DataFrame.

    The categories stay in a DataFrame because a string column's cardinality is unbounded.
    """

    dataset: Dataset
    fill_values: Mapping[str, float | None]
    categories: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, dataset: Dataset, medians_of: str = "true") -> Encoder:
        """Fit the encoder in one pass over `df`.

        Medians use only rows matching the `medians_of` predicate, to avoid leakage from held-out
        rows. Categories come from all rows, so that rare categories can always be encoded.
        """
        counts = sort_values(
            value_counts(df, dataset.features, weights={"n": medians_of})
        )
        medians = aggregate(
            counts.filter("data_type <> 'string'"), ["column_name"], quantile(0.5)
        )
        return cls(dataset, dict(medians.collect()), _select_categories(counts))

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode every feature as a double. Null and unseen categories become null."""
        df = impute_missing(df, self.fill_values)
        inline_codes, all_inlined = self._commonest
        code_exprs = {
            column: category_code(quoted(column), inline_codes.get(column, {}))
            for column in self.dataset.text_features
        }
        if all_inlined:
            return with_columns(df, **code_exprs)
        for column, code_expr in code_exprs.items():
            df = self._join_rare_categories(df, column, code_expr)
        return df

    def tables(self) -> dict[str, DataFrame]:
        """Return the two tables used to persist the encoder."""
        records = [
            {"column_name": name, "fill_value": v}
            for name, v in self.fill_values.items()
        ]
        return {
            "categories": self.categories,
            "fill_values": local_table(
                self.categories.sparkSession, records, FILL_VALUES_SCHEMA
            ),
        }

    @cached_property
    def _commonest(self) -> tuple[dict[str, dict[str, int]], bool]:
        """The most frequent categories' codes, up to the inlining limit, and whether all fit."""
        limit = INLINE_CATEGORIES.of(self.categories.sparkSession)
        top_categories = self.categories.orderBy(F.desc("n")).limit(limit + 1).collect()
        codes: dict[str, dict[str, int]] = {}
        for row in top_categories[:limit]:
            codes.setdefault(row.column_name, {})[row.category] = row.code
        return codes, len(top_categories) <= limit

    def _join_rare_categories(
        self, df: DataFrame, column: str, inline_code: str
    ) -> DataFrame:
        """Use a lookup join to encode categories that are not inlined in the query plan.

        Rows with an inlined or null category need no match. They get a non-matching salt, which
        spreads them evenly across the join's partitions to avoid skew.
        """
        lookup = self.categories.filter(f"column_name = {text(column)}").selectExpr(
            f"category AS {quoted(column)}", "0L AS _salt", "double(code) AS _code"
        )
        columns = ", ".join(map(quoted, df.columns))
        is_rare = f"{quoted(column)} IS NOT NULL AND {inline_code} IS NULL"
        salted = with_columns(df, _salt=f"if({is_rare}, 0L, xxhash64({columns}))")
        joined = salted.join(lookup, [column, "_salt"], "left")
        encoded = with_columns(joined, **{column: f"coalesce({inline_code}, _code)"})
        return encoded.select(*map(quoted, df.columns))


def fit_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each string column's distinct values, in code point order."""
    return _select_categories(sort_values(value_counts(df, columns)))


def feature_matrix(encoded: DataFrame, dataset: Dataset, *keep: str) -> DataFrame:
    """Assemble the encoded features into a `features` array, in schema order."""
    return encoded.selectExpr(
        *keep, f"array({', '.join(dataset.features)}) AS features"
    )


def _select_categories(sorted_counts: DataFrame) -> DataFrame:
    return sorted_counts.filter("data_type = 'string' AND is_present").selectExpr(
        "column_name", "item AS category", "distinct_before AS code", "n"
    )
