"""Edge-case rows for a test data directory. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import shutil

from holdfast.datasets import SHOP, TELCO
from tests.builders import (
    NAN,
    QUOTED_TELCO_HEADER,
    TELCO_HEADER,
    TELCO_LINE,
    entry,
    payload,
    make_request,
    shop,
    telco,
)

EDGE_CASE_TEXTS = [
    "",
    " F",
    "f",
    "null",
    "NA",
    'a,"b"\\',
    "two\r\nlines",
    "\xe9",
    "e\u0301",
    "📱",
    "ｆ",
]


def _shop_customers() -> list[dict]:
    """Build shop rows with constant columns, no `coupon_used` values and one `order_count` value."""
    tenures = [4.0, None, 5.0, NAN, 0.0, -0.0, 2.0, 2.0, 2.0, 7.5]
    rows = [
        shop(
            customer_id=97 * i - 600,
            churn=(0, 1, 0, 0, 1, None, 2)[i % 7],
            tenure=900.0 if i == 21 else tenures[i % 10],
            gender=[*EDGE_CASE_TEXTS, None][i // 2 % 12] if i % 2 else "M",
            coupon_used=NAN if i % 2 else None,
            order_count=3.0 if i == 1 else None,
            complain=i % 7 % 3 % 2,
            cashback_amount=0.1,
        )
        for i in range(32)
    ]
    return rows[::-1]


def _telco_customers() -> list[dict]:
    """Build telco rows with no valid positive churn label; about a third are identical."""
    return [
        *[telco()] * 4,
        telco(updated_at=202408, monthly_charges=NAN, total_charges=None),
        telco(updated_at=202408, monthly_charges=1.0, gender=None),
        telco(customer_id=2, churn="yes", tenure=None),
        telco(customer_id=2, churn=None, partner="${env:HOME}"),
        telco(customer_id=3, churn=" No", senior_citizen="it's"),
        telco(customer_id=4, tenure=999, monthly_charges=70.0),
        telco(customer_id=5, tenure=13, streaming_tv=""),
    ]


def _build_telco_csv_rows() -> list[dict]:
    lines = [
        TELCO_LINE,
        TELCO_LINE.replace("12", "").replace("50.5", "5e1"),
        TELCO_LINE.replace(",F,", ',"a,""b""",'),
        TELCO_LINE.replace(",F,", ',a"b,'),
        TELCO_LINE.replace(",F,", ',"",'),
        TELCO_LINE.replace("12", " 12"),
        TELCO_LINE.replace(",1,", f",{2**63},"),
        TELCO_LINE + ",",
        "",
        TELCO_HEADER,
    ]
    csv_texts = [
        "\n".join([TELCO_HEADER, *lines]),
        "\N{BYTE ORDER MARK}" + "\r\n".join([TELCO_HEADER, *lines, ""]),
        f"{QUOTED_TELCO_HEADER}\r\n{TELCO_LINE}\r",
        TELCO_HEADER,
        "",
        f"\n{TELCO_HEADER}\n{TELCO_LINE}",
    ]
    return [
        {"file_id": i, "file_name": "a.csv", "csv_text": t}
        for i, t in enumerate(csv_texts)
    ]


def _build_request_rows() -> list[dict]:
    valid_body = payload(SHOP)
    bodies = [
        *(
            valid_body,
            f" {valid_body}\n",
            valid_body[:-9],
            valid_body + " x",
            valid_body.replace('"', "'"),
            f"[{valid_body}]",
        ),
        *(None, "", "17", "null", "{}"),
        valid_body.replace("Tenure", "\\u0054enure"),
        valid_body[:-1] + ', "Tenure": "3"}',
        '{"Tenure": "3", ' + valid_body[1:],
        *(
            payload(SHOP, Tenure=None),
            payload(SHOP, CityTier=2.5),
            payload(SHOP, Gender=0),
        ),
        *(
            payload(SHOP, Gender=None),
            payload(SHOP, Gender="f"),
            payload(SHOP, Complain=True),
        ),
        *(payload(SHOP, ["Tenure"]), payload(SHOP, ["CustomerID", "Churn"])),
        *(payload(SHOP, Note="}"), payload(SHOP, Churn={"a": [1]})),
        *(payload(TELCO), payload(TELCO, CustomerID=3), payload(TELCO, Tenure=3)),
    ]
    timestamps = [
        "2025-02-01T00:00",
        "2025-03-02T01:00",
        "2025-03-09T02:30",
        "2025-03-31T23:59",
    ]
    endpoints = ["/predict", "/v1/predict", "/v2/predict"]
    rows = [
        make_request(i, body, timestamps[i % 4], endpoint=endpoints[i // len(bodies)])
        | {"caller_id": i % 5 or None}
        for i, body in enumerate(bodies * 3)
    ]
    return rows + rows[:1] * 40


def _entries() -> list[dict]:
    """Build prediction log entries for the shop dataset only, with none for telco."""
    return [
        entry("b", "2025-03-09T02:30", 1, Churn=1, Tenure=-0.0),
        entry("a", "2025-03-09T02:30", 0, Churn=1.0, Tenure=0, Gender="📱"),
        entry("c", "2025-03-09T02:29", 0, Churn="Yes", Tenure="3", CityTier=2.0),
        entry("d", "2025-01-01T23:59", 0, CustomerID=2**53 + 1, MaritalStatus=None),
        entry("e", "2025-01-01T00:00", 0, CustomerID=2**53, MaritalStatus=7),
        entry("f", "2025-01-02T00:00", 1, CustomerID=2**63, CashbackAmount=1e3),
        entry("g", "2025-01-02T00:00") | {"payload": "{}"},
    ]
