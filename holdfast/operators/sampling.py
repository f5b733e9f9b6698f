"""Deterministic shuffles, splits, folds and perturbations.

Every row gets a `draw`, a hash of the seed and the row's identity. A split of exact size is then
a threshold on the draw. Finding the threshold takes two or three small aggregations, and the rows
themselves are neither sorted nor shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import case_when, quoted
from holdfast.functions.values import draw
from holdfast.operators.frames import aggregate, with_columns
from holdfast.runtime import collect_bounded

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2

_RADIX_BITS = 12
_MAX_COUNTS = 1_000_000
_COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class Split:
    """Rows with a `subset` column, and the sizes of their training and test sets."""

    rows: DataFrame
    n_train: int
    n_test: int

    def subset(self, name: str) -> DataFrame:
        return self.rows.filter(f"subset = '{name}'")


def with_random_draw(
    df: DataFrame, key: str | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the `draw` column by hashing a unique `key`, or the whole row if `key` is None.

    Without a key, duplicate rows are numbered so that each gets an independent draw. Heavily
    duplicated rows are numbered across several tasks to limit skew.
    """
    if key is not None:
        return df.selectExpr("*", f"{draw(seed, 'order', quoted(key))} AS draw")
    columns = [quoted(name) for name in df.columns]
    # Hash the JSON form, because hashing the columns directly loses which of them are null.
    copy_batches = aggregate(df, columns, "count(*) AS _copies").selectExpr(
        "*",
        f"xxhash64(to_json(struct({', '.join(columns)}))) AS _content",
        f"explode(sequence(1L, _copies, {_COPIES_PER_TASK}L)) AS _first",
    )
    overflow_batches = copy_batches.filter(
        f"_copies > {_COPIES_PER_TASK} AND _first > 1"
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    last_copy = f"least(_first + {_COPIES_PER_TASK - 1}, _copies)"
    return (
        copy_batches.filter("_first = 1")
        .union(overflow_batches.repartition(num_partitions, "_content", "_first"))
        .selectExpr("*", f"explode(sequence(_first, {last_copy})) AS _copy")
        .selectExpr(*columns, f"{draw(seed, 'order', '_content', '_copy')} AS draw")
    )


def shuffle_within_classes(df: DataFrame, label: str) -> DataFrame:
    """Add `place`, the 1-based row number within each class, ordered by `draw`.

    Draws are uniform, so their top 16 bits split a class into evenly sized buckets that are
    numbered in parallel. The broadcast side has one row per class and bucket.
    """
    label_col = quoted(label)
    bucketed = df.selectExpr("*", "shiftright(draw, 48) AS _run")
    offsets = aggregate(bucketed, [label_col, "_run"], "count(*) AS n").selectExpr(
        label_col,
        "_run",
        f"sum(n) OVER (PARTITION BY {label_col} ORDER BY _run) - n AS _offset",
    )
    return bucketed.join(F.broadcast(offsets), [label, "_run"]).selectExpr(
        *map(quoted, df.columns),
        f"_offset + row_number() OVER (PARTITION BY {label_col}, _run ORDER BY draw) AS place",
    )


def holdout_split(df: DataFrame, test_share: float = DEFAULT_TEST_SHARE) -> Split:
    """Put exactly ceil(n * test_share) rows in 'test' and the rest in 'train', unstratified."""
    _validate_test_share(test_share)
    selector = _RadixSelector(df, "0L")
    n_test = math.ceil(selector.sizes[0] * Fraction(str(test_share)))
    (in_test,) = selector.among_first([(0, n_test)])
    split_df = df.selectExpr("*", f"if({in_test}, 'test', 'train') AS subset")
    return Split(split_df, selector.sizes[0] - n_test, n_test)


def balanced_split(
    df: DataFrame, label: str, test_share: float = DEFAULT_TEST_SHARE
) -> Split:
    """Undersample the majority class so that 'train' has equally many rows of both classes.

    With `min_subset` rows in the minority class, int(min_subset * (1 - test_share)) rows of each
    class go to 'train'. The next rows, up to rank min_subset + 1, go to 'test', and the rest of
    the majority class is 'unused'. If a class is empty, no rows are returned.
    """
    _validate_test_share(test_share)
    selector = _RadixSelector(df, quoted(label))
    n_minority = min(selector.sizes[0], selector.sizes[1])
    train_per_class = int(n_minority * (1 - test_share))
    n_used = {
        code: min(n_minority + 1, selector.sizes[code]) if n_minority else 0
        for code in (0, 1)
    }
    train_0, train_1, used_0, used_1 = selector.among_first(
        [(0, train_per_class), (1, train_per_class), *n_used.items()]
    )
    subset_expr = (
        f"CASE WHEN {train_0} OR {train_1} THEN 'train'"
        f" WHEN {used_0} OR {used_1} THEN 'test' ELSE 'unused' END"
    )
    split_df = df.selectExpr(
        "*", f"{n_minority}L AS min_subset", f"{subset_expr} AS subset"
    )
    return Split(
        split_df.filter("min_subset > 0"),
        2 * train_per_class,
        sum(n_used.values()) - 2 * train_per_class,
    )


def stratified_folds(df: DataFrame, label: str, n_folds: int) -> DataFrame:
    """Add a 0-based `fold` column. Within a class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"validation needs at least two folds, not {n_folds}")
    selector = _RadixSelector(df, quoted(label))
    boundaries = [
        (code, fold) for code in selector.sizes for fold in range(n_folds - 1)
    ]
    conditions = selector.among_first(
        (code, -(-selector.sizes[code] * (fold + 1) // n_folds))
        for code, fold in boundaries
    )
    branches: dict[str, int] = {}
    for condition, (_, fold) in zip(conditions, boundaries):
        branches.setdefault(condition, fold)
    return df.selectExpr("*", f"{case_when(branches, n_folds - 1)} AS fold")


def redraw(
    df: DataFrame,
    column: str,
    choices: Sequence[str],
    key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample `column` from the SQL literals in `choices`; repeat one to increase its weight."""
    choice_index = f"int(pmod({draw(seed, 'redraw', quoted(key))}, {len(choices)}))"
    return with_columns(df, **{column: f"array({', '.join(choices)})[{choice_index}]"})


def _validate_test_share(test_share: float) -> None:
    if not 0 <= test_share < 1:
        raise ValueError(
            f"the test share must be at least 0 and below 1, not {test_share}"
        )


class _RadixSelector:
    """Finds the k-th smallest draw of a group by radix selection.

    Each pass counts rows by the next bits of the draw, within the prefix that is known to contain
    the target row. A pass collects at most 2**_RADIX_BITS counts per target row.
    """

    def __init__(self, df: DataFrame, group_expr: str) -> None:
        self._group = group_expr
        self._draws = df.selectExpr(f"{group_expr} AS grp", "draw")
        self._top_counts = self._count(self._draws, 64 - _RADIX_BITS)
        self.sizes: Counter[int] = Counter()
        for row in self._top_counts:
            self.sizes[row.grp] += row.n

    def among_first(self, targets: Iterable[tuple[int, int]]) -> list[str]:
        """For each `(group, k)`, return a SQL predicate matching the group's k smallest draws."""
        targets = list(targets)
        thresholds = self._select({(group, k) for group, k in targets if k > 0})
        return [
            (
                f"({self._group} = {group} AND draw <= {thresholds[group, k]}L)"
                if k > 0
                else "false"
            )
            for group, k in targets
        ]

    def _select(self, targets: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        shift = 64 - _RADIX_BITS
        buckets = {
            (group, k): self._locate(self._top_counts, group, k) for group, k in targets
        }
        while buckets and shift > 0:
            fits_one_pass = all(
                size <= 1 << _RADIX_BITS for _, _, size in buckets.values()
            )
            step = shift if fits_one_pass else min(shift, _RADIX_BITS)
            prefixes = ", ".join(f"{prefix}L" for prefix, _, _ in buckets.values())
            candidates = self._draws.filter(
                f"shiftright(draw, {shift}) IN ({prefixes})"
            )
            shift -= step
            counts = self._count(candidates, shift)
            for (group, k), (prefix, rank, _) in buckets.items():
                prefix_counts = [row for row in counts if row.prefix >> step == prefix]
                buckets[group, k] = self._locate(prefix_counts, group, rank)
        return {target: prefix for target, (prefix, _, _) in buckets.items()}

    @staticmethod
    def _count(draws: DataFrame, shift: int) -> list:
        counts = aggregate(
            draws, ["grp", f"shiftright(draw, {shift}) AS prefix"], "count(*) AS n"
        )
        return sorted(
            collect_bounded(counts, _MAX_COUNTS, "counts of draws; too many classes?")
        )

    @staticmethod
    def _locate(counts: list, group: int, rank: int) -> tuple[int, int, int]:
        """Return (bucket prefix, rank in bucket, bucket size) for the group's `rank`-th draw."""
        for row_group, prefix, size in counts:
            if row_group == group:
                if rank <= size:
                    return prefix, rank, size
                rank -= size
        raise RuntimeError("the table changed while it was being split")
