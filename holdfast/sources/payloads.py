"""Strict parsing and serialization of customer records as JSON request bodies.

Only standard JSON objects are accepted. Keys are case-sensitive, and a duplicate key takes its last
value. A string field requires a JSON string, a double any number, and a bigint a 64-bit integer
written without a fraction or exponent. Anything else is parsed as null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from holdfast.datasets import DATASETS, Dataset, Field
from holdfast.functions.literals import all_of, let, quoted
from holdfast.functions.values import label_code, present
from holdfast.operators.frames import compute_once, union_all
from holdfast.runtime import repartition_if_small

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_corrupt')"
)
# True if only whitespace follows the first closing brace. The first check is a cheap fast path.
_ENDS_AT_FIRST_BRACE = (
    "octet_length(substring_index(payload, '}', 1)) + 1 = octet_length(payload)"
    r" OR payload RLIKE r'\A[^}]*+\}[ \t\r\n]*+\z'"
)
# ASCII codes of the characters that can start a non-string JSON value.
_NON_STRING_START_CODES = ", ".join(
    str(ord(character)) for character in "-0123456789[ft{"
)
# Prefixes of the variant type names accepted for each column type.
_ACCEPTED_TYPE_PREFIXES = {
    "string": "'STR'",
    "bigint": "'BIG'",
    "double": "'BIG', 'DEC', 'DOU'",
}


def parse_payloads(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the `payload` column and add a typed column for each field.

    Also adds `is_object`, `has_wrong_type` (at least one field has a type mismatch) and the
    top-level `keys`, including duplicates, which are null unless the payload is an object.

    Spark's typed parser is fast, but it ignores trailing content, coerces any value to a string
    and keeps a duplicate key's earlier value if a later one has the wrong type. Its result is used
    when none of these cases can apply; the few remaining payloads are reparsed strictly.
    """
    # Without this, a duplicate key inside a nested value would invalidate the whole payload.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    json_ddl = "".join(f"{quoted(field.name)} {field.type}, " for field in fields)
    column_ddl = "".join(f"{quoted(field.column)} {field.type}, " for field in fields)
    parsed = f"from_json(payload, '{json_ddl}_seal string, _corrupt string', {_STRICT_JSON_OPTIONS})"
    fast_parse = (
        f"CAST({parsed} AS struct<{column_ddl}_seal string, _corrupt string>) AS _quick"
    )

    values = {field: f"_quick.{quoted(field.column)}" for field in fields}
    use_fast_path = all_of(
        [
            "_quick._corrupt IS NULL",
            *(
                f"(ascii({v}) IN ({_NON_STRING_START_CODES})) IS NOT TRUE"
                for f, v in values.items()
                if f.is_text
            ),
            _ENDS_AT_FIRST_BRACE,
        ]
    )
    record = (
        f"if({use_fast_path}, {_record(values, 'false')}, {_parse_via_variant(fields)})"
    )
    return compute_once(
        df.selectExpr("*", fast_parse), df.columns, _record=record
    ).selectExpr(
        *map(quoted, df.columns),
        "_record.*",
        "_record IS NOT NULL AS is_object",
        "if(_record IS NULL, NULL, json_object_keys(payload)) AS keys",
    )


def read_records(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns and a typed column for each payload field."""
    return parse_payloads(df, fields).selectExpr(
        *keep, *(quoted(f.column) for f in fields)
    )


def records_with_key(
    df: DataFrame, fields: Sequence[Field], key_field: Field
) -> DataFrame:
    """Parse the distinct rows whose payload contains `key_field`, regardless of its value."""
    prefilter = (
        rf"contains(payload, '\"{key_field.name}\"') OR contains(payload, r'\u')"
    )
    parsed = parse_payloads(df.filter(prefilter).distinct(), fields)
    return parsed.filter(
        f"{key_field.column} IS NOT NULL OR array_contains(keys, '{key_field.name}')"
    )


def qualify_field(dataset: Dataset, field: Field) -> Field:
    """Return the field with its column name prefixed by the dataset name to avoid collisions."""
    return replace(field, column=f"{dataset.name}_{field.column}")


def log_entries(
    log: DataFrame,
    dataset: Dataset,
    columns: Sequence[str],
    keep: Sequence[str] = ("prediction",),
) -> DataFrame:
    """Return one dataset's prediction log entries, with the given customer columns parsed."""
    entries = repartition_if_small(
        log.filter(f"dataset = {dataset.number}").selectExpr(*keep, "payload")
    )
    return read_records(
        entries, [dataset.field(name) for name in columns], entries.columns[:-1]
    )


def with_customer_id(log: DataFrame) -> DataFrame:
    """Add `customer_id` to log entries of any dataset."""
    return _with_value(log, "customer_id", lambda d: d.key, lambda field: field.column)


def with_label(log: DataFrame) -> DataFrame:
    """Add `actual` to log entries of any dataset: the payload's label as 0 or 1, if it is valid."""
    return _with_value(
        log, "actual", lambda d: d.label, lambda f: label_code(f.column, f.type)
    )


def to_payload(dataset: Dataset) -> str:
    """Build SQL to serialize a customer as JSON. Nulls are included because routing counts keys."""
    members = ", ".join(
        f"{present(f.column, f.type)} AS {quoted(f.name)}" for f in dataset.fields
    )
    return f"to_json(struct({members}), map('ignoreNullFields', 'false'))"


def _record(values: dict[Field, str], has_wrong_type: str) -> str:
    members = "".join(
        f"{value} AS {quoted(field.column)}, " for field, value in values.items()
    )
    return f"struct({members}{has_wrong_type} AS has_wrong_type)"


def _parse_via_variant(fields: Sequence[Field]) -> str:
    """Build SQL to parse values as variants, preserving their JSON types. Non-objects yield null.

    The payload is parsed as the first of two array elements. The second is a sentinel holding the
    payload's hash, which the payload cannot forge. It is only reached if there is no trailing data.
    """
    checksum = "string(xxhash64(payload))"
    wrapped = f"""concat('{{"items":[', payload, ',{{"_seal":', {checksum}, '}}]}}')"""
    json_ddl = "".join(f"{quoted(field.name)} variant, " for field in fields)
    column_ddl = "".join(f"{quoted(field.column)} variant, " for field in fields)
    schema = "struct<items array<struct<{}_seal string>>, _corrupt string>"
    parsed = (
        f"from_json({wrapped}, '{schema.format(json_ddl)}', {_STRICT_JSON_OPTIONS})"
    )

    values, type_mismatches = {}, ["false"]
    for field in fields:
        variant = f"whole.items[0].{quoted(field.column)}"
        type_matches = f"left(schema_of_variant({variant}), 3) IN ({_ACCEPTED_TYPE_PREFIXES[field.type]})"
        values[field] = f"if({type_matches}, try_cast({variant} AS {field.type}), NULL)"
        type_mismatches.append(f"NOT ({type_matches} OR is_variant_null({variant}))")
    is_object = (
        "whole._corrupt IS NULL AND get(whole.items, 0) IS NOT NULL"
        f" AND get(whole.items, 1)._seal = {checksum}"
    )
    record = _record(values, f"array_max(array({', '.join(type_mismatches)}))")
    envelope = f"CAST({parsed} AS {schema.format(column_ddl)})"
    return let("whole", envelope, f"if({is_object}, {record}, NULL)")


def _with_value(
    log: DataFrame,
    name: str,
    get_column: Callable[[Dataset], str],
    to_expr: Callable[[Field], str],
) -> DataFrame:
    fields = {d.number: qualify_field(d, d.field(get_column(d))) for d in DATASETS}
    # Datasets may declare the same key with different types, so parse each one separately.
    dataset_dfs = (
        parse_payloads(log.filter(f"dataset = {dataset_number}"), [field]).selectExpr(
            *log.columns, f"{to_expr(field)} AS {name}"
        )
        for dataset_number, field in fields.items()
    )
    return union_all(dataset_dfs)
