"""Test queries on small synthetic inputs against hand-calculated results.

Each test's input directory contains only the tables its query requires.
"""

import math
import shutil

import pytest

from holdfast import TELCO
from holdfast.queries.catalog import all_queries
from holdfast.sources.tables import table_path
from tests.builders import NAN, entry, make_request, shop, telco, write_rows
from tests.comparing import assert_same_rows, to_rows


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, predicate: str = "true", **tables) -> list[tuple]:
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", name, rows)
        return to_rows(
            all_queries()[query_name](spark, str(tmp_path)).filter(predicate)
        )

    return run_query


def test_density_by_class(answer):
    # Retained customers have tenures 0 and 199, so the sample standard deviation is 199 / sqrt(2).
    customers = [
        shop(tenure=0.0),
        shop(tenure=199.0),
        shop(tenure=NAN),
        *[shop(churn=1)] * 2,
    ]
    bandwidth = 199 / math.sqrt(2) * 2**-0.2

    def gaussian_kernel(distance: float) -> float:
        return math.exp(-((distance / bandwidth) ** 2) / 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )

    assert_same_rows(
        answer("density_by_class", shop_customers=customers),
        [
            (
                0,
                x,
                float(x),
                bandwidth,
                (gaussian_kernel(x) + gaussian_kernel(199 - x)) / 2,
            )
            for x in range(200)
        ],
    )


def test_target_correlation(answer):
    rows = [
        (0, 1.0, "F"),
        (0, 2.0, "M"),
        (1, 6.0, "M"),
        (1, NAN, "M"),
        (None, 9.0, "A"),
    ]
    customers = [
        shop(churn=churn, tenure=tenure, gender=gender)
        for churn, tenure, gender in rows
    ]
    # Pearson correlations from sums of products and squares of deviations.
    # Encoding imputes the missing tenure with the median, 2.
    raw_corr = 3 / math.sqrt(14 * 2 / 3)
    imputed_corr = 2.5 / math.sqrt(14.75 * 1)
    column_filter = "column_name IN ('tenure', 'gender', 'complain')"
    assert_same_rows(
        answer("target_correlation", column_filter, shop_customers=customers),
        [
            ("tenure", raw_corr, imputed_corr, True),
            ("gender", None, 0.5 / math.sqrt(0.75 * 1), False),
            ("complain", None, None, False),
        ],
    )


def test_sigma_bounds(answer):
    # 99 zeros and one 100 have a mean of 1 and a sample variance of 9,900 / 99.
    tenures = [*[0.0] * 99, 100.0, NAN, None]
    tables = {
        "shop_customers": [shop(tenure=t) for t in tenures],
        "telco_customers": [telco()],
    }
    assert_same_rows(
        answer("sigma_bounds", "column_name = 'tenure'", **tables),
        [
            (1, "tenure", 100, 1.0, 10.0, -59.0, 61.0, 1),
            (2, "tenure", 1, 12.0, None, None, None, 0),
        ],
    )


def test_missing_map(answer):
    tenures = {-1: None, 0: NAN, 7: 1.0, 8: 1.0, 499: 1.0, 1_500: 1.0}
    customers = [
        shop(customer_id=key, tenure=tenure, gender="")
        for key, tenure in tenures.items()
    ]
    assert_same_rows(
        answer(
            "missing_map",
            "column_name = 'tenure' OR n_miss > 0",
            shop_customers=customers,
        ),
        [
            (-500, "tenure", 1, 1, 1.0),
            (0, "tenure", 4, 1, 0.25),
            (1_500, "tenure", 1, 0, 0.0),
        ],
    )


def test_key_uniqueness(answer):
    entries = [
        entry(str(i), "2025-01-01", CustomerID=key)
        for i, key in enumerate([5, 5, "5", None])
    ]
    tables = {
        "shop_customers": [shop(), shop(customer_id=2)],
        "telco_customers": [telco(customer_id=key) for key in (1, 1, 1, 2, 2, 3)],
    }
    assert_same_rows(
        answer("key_uniqueness", prediction_log=entries, **tables),
        [
            ("shop_customers", 2, 0, 2, 0, 1),
            ("telco_customers", 6, 0, 3, 2, 3),
            ("shop_entries", 4, 2, 1, 1, 2),
            ("telco_entries", 0, 0, 0, 0, 0),
        ],
    )


def test_classification_report(answer):
    outcomes = [
        *[("No", 0)] * 3,
        ("No", 1),
        *[("Yes", 0)] * 2,
        *[("Yes", 1)] * 4,
        ("yes", 1),
    ]
    entries = [
        entry("id", "2025-01-01", prediction, TELCO, Churn=label)
        for label, prediction in outcomes
    ]
    assert_same_rows(
        answer("classification_report", prediction_log=entries),
        [
            (2, "0", 3 / 5, 3 / 4, 2 / 3, 4),
            (2, "1", 4 / 5, 2 / 3, 8 / 11, 6),
            (2, "macro", 0.7, 17 / 24, 23 / 33, 10),
            (2, "weighted", 0.72, 0.7, 116 / 165, 10),
        ],
    )


def test_split_counts(answer):
    features = [{"feature_no": i, "column_name": name} for i, name in enumerate("abcd")]
    splits = [(0, 2, 1.0), (0, 2, 2.0), (1, 2, 1.0), (1, 1, 12.0), (1, -1, 0.0)]
    nodes = [dict(zip(["tree_no", "feature_no", "gain"], split)) for split in splits]
    tables = {"model_features": features, "model_nodes": nodes}
    tables = {
        name: [row | {"model_version": 1} for row in rows]
        for name, rows in tables.items()
    }
    assert_same_rows(
        [row[1:] for row in answer("split_counts", **tables)],
        [
            ("c", 3, 2, 0.25, 1),
            ("b", 1, 1, 0.75, 2),
            ("a", 0, 0, 0.0, 3),
            ("d", 0, 0, 0.0, 4),
        ],
    )


def test_frequent_items_requires_only_prediction_log(answer):
    entries = [
        entry(str(i), "2025-01-01", Gender=gender) for i, gender in enumerate("MFM")
    ]
    result = answer("frequent_items", "column_name = 'gender'", prediction_log=entries)
    assert sorted(row[2:4] for row in result) == [("F", 1), ("M", 2)]


def test_reject_requests_does_not_require_model_nodes(answer, tiny, tmp_path):
    for name in ("model_versions", "model_features"):
        shutil.copyfile(table_path(tiny, name), table_path(str(tmp_path), name))
    (rejected,) = answer("reject_requests", score_requests=[make_request(1, "{")] * 2)
    assert "malformed" in rejected
