"""Tests for payload parsing. The malformed and wrongly typed request bodies are synthetic."""

import json
import math
import random

from holdfast import Field
from holdfast.runtime import local_table
from holdfast.sources.payloads import parse_payloads

FIELDS = [
    Field("whole", "n", "bigint"),
    Field("real", "N", "double"),
    Field("text", "t", "string"),
]
JSON_VALUES = [
    *(
        "0",
        "-0",
        "7",
        "7.0",
        "1e2",
        "-0.25E-3",
        str(2**63 - 1),
        str(2**63),
        "0." + "123" * 9,
    ),
    *('"7"', '"NaN"', '""', '"f"', '"}"', r'"é\n\\"', '"true"', "null", "true", "[1]"),
    *(
        '{"k": {"k": 1, "k": 2}}',
        "NaN",
        "-Infinity",
        "01",
        "+1",
        ".5",
        "'a'",
        '"a\nb"',
        r'"\q"',
    ),
]
PAYLOAD_SUFFIXES = ["}", "}", "}", "}", "} \n", "} x", "}}", "},{}", "}]}", ",}", ""]


def _get_expected_parse_result(body: str | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        members = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        members = None
    if not isinstance(members, dict):
        return False, None, None, None, None, None
    raw_int, raw_float, raw_str = raw_values = [
        members.get(field.name) for field in FIELDS
    ]
    typed_values = (
        raw_int if type(raw_int) is int and -(2**63) <= raw_int < 2**63 else None,
        float(raw_float) if type(raw_float) in (int, float) else None,
        raw_str if type(raw_str) is str else None,
    )
    has_wrong_type = any(
        raw is not None and typed is None
        for raw, typed in zip(raw_values, typed_values)
    )
    return True, sorted(members), has_wrong_type, *typed_values


def test_payload_parsing_matches_strict_json_parser(spark):
    rng = random.Random(1)
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{}",
        "\t{ }",
        "{'n': 1}",
        "{n: 1}",
    ]
    bodies += [f'{{"{key}": {value}}}' for key in "nNtx" for value in JSON_VALUES]
    for _ in range(3000):
        keys = rng.choices([*"nNtx", "_seal", "_corrupt", "items"], k=rng.randint(1, 4))
        members = ", ".join(f'"{key}": {rng.choice(JSON_VALUES)}' for key in keys)
        bodies.append("{" + members + rng.choice(PAYLOAD_SUFFIXES))

    df = local_table(spark, ({"payload": body} for body in bodies), "payload string")
    parsed_df = parse_payloads(df.repartition(2), FIELDS).selectExpr(
        *("payload", "is_object", "sort_array(array_distinct(keys))", "has_wrong_type"),
        *(field.column for field in FIELDS),
    )
    for body, *result in parsed_df.collect():
        assert tuple(result) == _get_expected_parse_result(body), body


def test_filter_on_parsed_field_does_not_reparse_json(spark):
    payloads_df = spark.range(3).selectExpr("string(id) AS payload")
    parsed_df = parse_payloads(payloads_df, FIELDS)
    dfs = (parsed_df, parsed_df.filter("real > 1"))
    plans = [df._jdf.queryExecution().optimizedPlan() for df in dfs]
    assert len({plan.toString().count("from_json") for plan in plans}) == 1
