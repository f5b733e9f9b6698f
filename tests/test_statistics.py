import math
import random
from collections import defaultdict

import numpy as np
import pytest

from holdfast import SHOP, TELCO
from holdfast.functions.significance import chi_square_tail, kolmogorov_tail
from holdfast.operators import cleaning
from holdfast.operators.drift import drift_report, paired_counts
from holdfast.operators.encoding import Encoder
from holdfast.operators.metrics import probability_counts, ranking_metrics
from holdfast.operators.ordering import running_totals
from holdfast.operators.profiling import missing_report
from holdfast.runtime import INLINE_CATEGORIES, WINDOW_ROWS, local_table
from tests.builders import NAN, shop, telco
from tests.comparing import assert_same_rows, to_rows


def _column(spark, values, data_type="double"):
    return local_table(spark, ({"x": value} for value in values), f"x {data_type}")


@pytest.mark.parametrize("window_rows", [10, 10_000])
def test_running_totals_with_skewed_groups(window_rows, spark, lower):
    lower(WINDOW_ROWS, window_rows)
    rows = [{"g": 0 if x % 5 else x % 4 + 1, "x": x, "w": x % 7} for x in range(300)]
    df = local_table(spark, rows[::-1], "g int, x int, w bigint")
    totals = defaultdict(int)
    prefix_sums = defaultdict(int)
    previous = {}
    expected = []
    for row in rows:
        totals[row["g"]] += row["w"]
    for group, x, weight in map(dict.values, rows):
        expected.append(
            (group, x, weight, prefix_sums[group], totals[group], previous.get(group))
        )
        prefix_sums[group], previous[group] = prefix_sums[group] + weight, x
    assert_same_rows(
        to_rows(running_totals(df, ["g"], ["x"], {"w": "w"}, "x")), expected
    )


def test_medians_interpolate_and_imputation_is_idempotent(spark):
    rows = [{"a": 4, "b": NAN}, {"a": None, "b": None}, {"a": 5, "b": None}]
    df = local_table(spark, rows, "a bigint, b double")
    medians = cleaning.compute_medians(df, ["a", "b"])
    assert medians == {"a": 4.5, "b": None}
    imputed_df = cleaning.impute_missing(df, medians, "n")
    assert to_rows(imputed_df) == [(4.0, None, 0), (4.5, None, 1), (5.0, None, 0)]
    assert to_rows(cleaning.impute_missing(imputed_df, medians)) == to_rows(imputed_df)


def test_outlier_fences_match_imputed_column(spark):
    rng = random.Random(3)
    columns = {
        f"c{n_missing}": [None] * n_missing
        + [float(rng.randint(0, 30)) for _ in range(41 - n_missing)]
        for n_missing in (0, 1, 20, 36, 37, 39, 40)
    }
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    df = local_table(spark, rows, ", ".join(f"{name} double" for name in columns))
    for name, fences in cleaning.compute_outlier_fences(df, list(columns)).items():
        values = np.array(columns[name], float)
        q05, q95 = np.quantile(
            np.nan_to_num(values, nan=np.nanmedian(values)), [0.05, 0.95]
        )
        assert fences.lower_bound == pytest.approx(q05 - 1.5 * (q95 - q05))
        assert fences.upper_bound == pytest.approx(q95 + 1.5 * (q95 - q05))


def test_drop_outliers_keeps_boundary_values(spark):
    values = [-15.5, -15.0, *[0.0] * 30, None, *[10.0] * 30, 25.0, 25.5]
    filtered_df = cleaning.drop_outliers(_column(spark, values), "x")
    assert set(to_rows(filtered_df)) == {
        (x, x == 5) for x in (-15.0, 0.0, 5.0, 10.0, 25.0)
    }


def test_strict_label_encoding_reports_invalid_value_and_accepts_numeric(spark):
    with pytest.raises(Exception, match='invalid x "yes"'):
        cleaning.encode_binary_label(
            _column(spark, ["No", "yes"], "string"), "x", strict=True
        ).collect()
    encoded_df = cleaning.encode_binary_label(
        _column(spark, ["No", "Yes"], "string"), "x", strict=True
    )
    assert to_rows(encoded_df) == [(0,), (1,)]
    assert to_rows(cleaning.encode_binary_label(encoded_df, "x", strict=True)) == [
        (0,),
        (1,),
    ]


def test_schema_error_lists_all_invalid_columns(spark):
    df = local_table(spark, [shop()], SHOP.schema).drop("gender")
    df = df.selectExpr("* EXCEPT (tenure)", "'4' AS tenure")
    with pytest.raises(
        cleaning.SchemaError, match="tenure is string.*gender is missing"
    ):
        cleaning.require_fields(df, SHOP.fields)


def test_missing_percentages_round_half_to_even(spark):
    df = spark.range(800).selectExpr(
        *(f"if(id < {n}, NULL, 1) AS c{n}" for n in (1, 3, 25))
    )
    assert {row.n_miss: row.ratio for row in missing_report(df).collect()} == {
        1: 0.12,
        3: 0.38,
        25: 3.12,
    }


def test_encoder_joins_large_vocabulary_with_skewed_category(spark, lower):
    lower(INLINE_CATEGORIES, 8)
    genders = ["hot"] * 100 + [None] * 5 + [f"rare {i}" for i in range(60)]
    rows = (telco(customer_id=i, gender=gender) for i, gender in enumerate(genders))
    df = local_table(spark, rows, TELCO.schema)
    encoded_df = Encoder.fit(df, TELCO).transform(df)
    codes = {name: float(i) for i, name in enumerate(sorted(set(genders) - {None}))}
    assert encoded_df.columns == TELCO.columns
    expected = enumerate(map(codes.get, genders))
    assert_same_rows(to_rows(encoded_df.select("customer_id", "gender")), expected)


def test_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(5)
    groups = {
        "mixed": [(rng.randint(0, 1), rng.randint(0, 9) / 9) for _ in range(80)],
        "tied": [(0, 0.3), (1, 0.3), (1, 0.3)],
        "one class": [(1, 0.2), (1, 0.9)],
    }
    rows = [
        {"g": g, "y": y, "probability": p}
        for g, scores in groups.items()
        for y, p in scores
    ]
    df = local_table(spark, rows, "g string, y int, probability double")
    metrics_df = ranking_metrics(probability_counts(df, "y", ["g"]), ["g"])
    mixed = groups["mixed"]
    pair_scores = [
        (p > q) + (p == q) / 2 for y, p in mixed if y for z, q in mixed if not z
    ]
    assert_same_rows(
        to_rows(metrics_df.select("g", "roc_auc")),
        [
            ("mixed", sum(pair_scores) / len(pair_scores)),
            ("tied", 0.5),
            ("one class", None),
        ],
    )


def _closed_form_chi_square_sf(statistic: float, dof: int) -> float:
    x = statistic / 2
    shapes = [dof / 2 - j for j in range(1, dof // 2 + 1)]
    terms = (math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in shapes)
    return math.fsum(terms) + (math.erfc(math.sqrt(x)) if dof % 2 else 0)


def test_chi_square_tail_preserves_precision_across_magnitudes(spark):
    cases = [
        {"statistic": max(dof + z_score * math.sqrt(2 * dof), 1e-4), "degrees": dof}
        for dof in (1, 2, 3, 10, 111, 20_001)
        for z_score in (-3, -0.1, 0, 1, 1.5, 6, 25)
    ]
    df = local_table(spark, cases, "statistic double, degrees bigint")
    for *case, p_value in df.selectExpr(
        "*", chi_square_tail("statistic", "degrees")
    ).collect():
        assert math.isclose(
            p_value, _closed_form_chi_square_sf(*case), rel_tol=1e-9
        ), case


def test_kolmogorov_tail_matches_tabulated_values(spark):
    p_values_df = _column(spark, [0.0, 0.5, 1.0, 1.3581, 1.6276]).selectExpr(
        kolmogorov_tail("x")
    )
    expected = [1, 0.96395, 0.27, 0.05, 0.01]
    assert [row[0] for row in p_values_df.collect()] == pytest.approx(
        expected, abs=1e-5
    )


def test_drift_statistic_is_symmetric_and_zero_for_identical_inputs(spark):
    baseline_df = spark.range(200).selectExpr(
        "double(id) AS x", "id % 3 AS k", "string(NULL) AS t"
    )
    shifted_df = baseline_df.selectExpr("x + 50 AS x", "k % 2 AS k", "'a' AS t")

    def compute_drift(reference_df, current_df):
        report_df = drift_report(
            paired_counts(reference_df, current_df, ["x", "k", "t"])
        )
        return to_rows(report_df.select("column_name", "statistic", "category"))

    expected_no_drift = [
        ("x", 0.0, "NO_DRIFT"),
        ("k", 0.0, "NO_DRIFT"),
        ("t", None, "UNSCORED"),
    ]
    assert_same_rows(compute_drift(baseline_df, baseline_df), expected_no_drift)
    forward_drift = compute_drift(baseline_df, shifted_df)
    assert_same_rows(compute_drift(shifted_df, baseline_df), forward_drift)
    assert ("x", pytest.approx(0.25), "DRIFT") in forward_drift
