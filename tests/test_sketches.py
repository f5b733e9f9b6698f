"""Check that sketch estimates are within their error bounds of exact results from DuckDB."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from holdfast import SHOP
from holdfast.operators.sketches import (
    extract_estimates,
    merge_profiles,
    sketch_profile,
)
from holdfast.plans.daily_profiles import DailyProfiles
from holdfast.runtime import local_table
from holdfast.sources.tables import SCHEMAS
from tests.builders import entry
from tests.comparing import assert_same_rows, connect, to_rows

QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def _assert_quantile(
    estimate, values: pd.Series, quantile: float, rank_error: float
) -> None:
    if values.empty:
        assert estimate is None
        return
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_merged_profiles_stay_small_and_accurate(spark):
    df = spark.range(400_000).selectExpr("id % 9 AS part", "double(id % 200000) AS x")
    merged_df = merge_profiles(sketch_profile(df, ["x"], ["part"])).selectExpr(
        "*", "length(distinct_sketch) + length(quantile_sketch) AS n_bytes"
    )
    row = extract_estimates(merged_df).first()
    assert row.n == 400_000 and row.n_bytes < 80_000
    assert row.distinct_estimate == pytest.approx(200_000, rel=0.03)
    assert row.q50 == pytest.approx(100_000, abs=1000)


def test_reprofiling_overwrites_only_target_date(spark, output):
    entries = [
        entry("a", "2025-01-06T00:00"),
        entry("b", "2025-01-12T23:59", CustomerID=2),
    ]
    late_entries = [entry("c", "2025-01-06T23:59"), entry("d", "2025-01-12T01:00")]
    profiles = DailyProfiles(spark, SHOP, [SHOP.key], output)
    profiles.update(local_table(spark, entries, SCHEMAS["prediction_log"]))
    profiles.update(
        local_table(spark, entries + late_entries, SCHEMAS["prediction_log"]),
        date(2025, 1, 6),
    )
    weekly_df = profiles.weekly().select("week_start", "n_rows", "distinct_estimate")
    assert_same_rows(to_rows(weekly_df), [(date(2025, 1, 6), 3, 2)])
