"""Deduplicate a micro-batch against stored rows, at a cost that scales with the batch.

A duplicate has the same key and timestamp as its original, so it can only be in the same day
partition. Only the batch's key range is read from each of those partitions. For a small batch, the
keys are broadcast to avoid shuffling the historical data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.literals import text
from holdfast.operators.frames import aggregate, union_all
from holdfast.runtime import (
    BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint,
    collect_bounded,
)
from holdfast.sources.incremental import AppendTable

MAX_DAYS = 100_000
# Batches with more days than this use one overall key range instead of one range per day.
_MAX_RANGED_DAYS = 64


class MicroBatch:
    """A micro-batch whose `rows` include a `log_day` column derived from `timestamp_col`."""

    def __init__(self, batch_df: DataFrame, key: str, timestamp_col: str) -> None:
        self.rows = batch_df.selectExpr("*", f"to_date({timestamp_col}) AS log_day")
        self._key = key
        self._keys = self.rows.select(key, "log_day").dropna()
        ranges = aggregate(
            self._keys, ["log_day"], f"min({key})", f"max({key})", "count(*) AS n"
        )
        self._extents = collect_bounded(ranges, MAX_DAYS, "days in one batch")

    @property
    def days(self) -> list[date]:
        return [key_range.log_day for key_range in self._extents]

    def fresh(self, *tables: AppendTable, rows: DataFrame | None = None) -> DataFrame:
        """Deduplicate the batch, or `rows` derived from it, and drop keys already in `tables`.

        The lookup is eager, so the result does not change while the tables are being written.
        """
        rows = (self.rows if rows is None else rows).dropDuplicates([self._key])
        if (existing_keys := self.stored_in(*tables)) is None:
            return rows
        return rows.join(
            broadcast_if_small(checkpoint(existing_keys)), self._key, "left_anti"
        )

    def stored_in(self, *tables: AppendTable) -> DataFrame | None:
        """Return the batch keys already in `tables`, or None if no day partition matches."""
        key_dfs = (
            table.stored_keys(log_day=self.days) for table in tables if self.days
        )
        if not (
            candidates := [
                df.filter(self._in_range()) for df in key_dfs if df is not None
            ]
        ):
            return None
        is_small = sum(day.n for day in self._extents) <= BROADCAST_ROWS.of(
            self.rows.sparkSession
        )
        keys = self._keys.select(self._key)
        keys = keys.hint("broadcast") if is_small else keys.distinct().hint("merge")
        return (
            union_all(candidates).select(self._key).join(keys, self._key, "left_semi")
        )

    def _in_range(self) -> str:
        def between(*bounds: int | str) -> str:
            low, high = (
                text(bound) if isinstance(bound, str) else bound for bound in bounds
            )
            return f"{self._key} >= {low} AND {self._key} <= {high}"

        days, min_keys, max_keys, _ = zip(*self._extents)
        if len(days) > _MAX_RANGED_DAYS:
            return between(min(min_keys), max(max_keys))
        ranges = map(between, min_keys, max_keys)
        return " OR ".join(
            f"log_day = DATE '{day}' AND {cond}" for day, cond in zip(days, ranges)
        )
