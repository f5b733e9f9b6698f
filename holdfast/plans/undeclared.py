"""Prepare arbitrary CSV files for training using schema inference.

Field names come from the header, types are inferred from all values, and roles are derived from
the types. Field k is aliased to `c<k>` internally, so headers may contain arbitrary names.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import Dataset, Field
from holdfast.functions.literals import case_when, text
from holdfast.operators.cleaning import SchemaError
from holdfast.operators.encoding import Encoder, feature_matrix
from holdfast.operators.frames import aggregate, compute_once
from holdfast.plans.preparation import load_encoder, save_encoder
from holdfast.runtime import local_table, staged
from holdfast.sources import csv_files, folders
from holdfast.sources.deliveries import reject
from holdfast.sources.tables import write_tables

_FIELDS_SCHEMA = "field_no int, `column` string, name string, type string, role string"
_LINEAGE_COLUMNS = ("file_id", "line_no")


def prepare_with_inferred_schema(
    spark: SparkSession,
    path: str,
    label: str,
    identifiers: Collection[str],
    output: str,
) -> dict[str, DataFrame]:
    """Build a numeric training table from a folder or archive of CSV files.

    The header is the most common first line, with ties broken by the lowest file ID. All fields
    except `label` and `identifiers` are features. The job writes:

    * `records`: typed records with column names from the header;
    * `training`: the `label` as 0 or 1 and the `features` in header order;
    * `quarantine`: files with a mismatched header, malformed lines and invalid records, each with
      a reason;
    * `fields` and `encoder`: loaded by `load_inferred_encoder` to encode new records.

    Raises `SchemaError` unless the header contains the label and at least one feature.
    """
    if folders.contains_parquet(spark, path):
        lines = csv_files.numbered_lines_of_archive(spark.read.parquet(path))
    else:
        lines = csv_files.numbered_lines_of_folder(spark, path)
    header_line, header = _most_common_header(lines)
    if label not in header or not set(header) - {label, *identifiers}:
        raise SchemaError(
            f"the files at {path} have no header with {label!r} and a feature"
        )

    with staged(_validate_lines(lines, header_line, len(header))) as parsed:
        dataset = _infer_dataset(
            parsed.filter("outcome = 'ok'").select("line"), header, label, identifiers
        )
        validated = _cast_and_validate(parsed, dataset)
        valid_records = validated.filter("outcome = 'ok'").select(
            *_LINEAGE_COLUMNS, "label", *dataset.features
        )
        encoder = Encoder.fit(valid_records, dataset)
        records = validated.filter("outcome IN ('ok', 'bad_record')").select(
            *dataset.columns, *_LINEAGE_COLUMNS
        )
        tables = {
            "records": records.toDF(*_deduplicate_names([*header, *_LINEAGE_COLUMNS])),
            "training": feature_matrix(
                encoder.transform(valid_records), dataset, *_LINEAGE_COLUMNS, "label"
            ),
            "quarantine": validated.filter("outcome <> 'ok'").selectExpr(
                *_LINEAGE_COLUMNS, "file_name", "outcome", "reason", "line AS raw_text"
            ),
            "fields": _describe_schema(spark, dataset),
        }
        save_encoder(encoder, output)
        return write_tables(tables, output)


def load_inferred_encoder(spark: SparkSession, output: str) -> Encoder:
    """Load the encoder and inferred schema saved by `prepare_with_inferred_schema`."""
    rows = sorted(
        spark.read.schema(_FIELDS_SCHEMA).parquet(f"{output}/fields").collect()
    )
    fields = [Field(row.column, row.name, row.type) for row in rows]
    (label,) = (row.name for row in rows if row.role == "label")
    identifiers = [row.name for row in rows if row.role == "identifier"]
    return load_encoder(spark, _dataset(fields, label, identifiers), output)


def _most_common_header(lines: DataFrame) -> tuple[str, list[str]]:
    headers = lines.filter("line_no = 1 AND first_line <> ''")
    counts = aggregate(
        headers, ["first_line AS line"], "-count(*) AS rank", "min(file_id) AS tie"
    )
    top_header = csv_files.split_fields(counts.orderBy("rank", "tie").limit(1)).first()
    return (top_header.line, top_header.fields or []) if top_header else ("", [])


def _validate_lines(lines: DataFrame, header_line: str, n_fields: int) -> DataFrame:
    """Parse lines and add `outcome` and `reason`, flagging malformed lines and wrong headers."""
    has_header = f"first_line = {text(header_line)}"
    lines = lines.filter(f"if({has_header}, line_no > 1 AND line <> '', line_no = 1)")
    reject_reasons = {
        "line_no = 1": "'wrong_header'",
        "fields IS NULL": "'broken_quotes'",
    }
    reject_reasons[f"size(fields) <> {n_fields}"] = "'wrong_field_count'"
    outcome = case_when(
        {"reason IS NULL": "'ok'", "line_no = 1": "'bad_file'"}, "'bad_line'"
    )
    parsed = csv_files.split_fields(lines.drop("first_line"))
    validated = compute_once(parsed, parsed.columns, reason=case_when(reject_reasons))
    return validated.selectExpr("*", f"{outcome} AS outcome")


def _infer_dataset(
    lines: DataFrame, header: list[str], label: str, identifiers: Collection[str]
) -> Dataset:
    types = csv_files.infer_types(lines, header).select(
        "column_no", "field_name", "inferred_type"
    )
    fields = [Field(f"c{i}", name, dtype) for i, name, dtype in sorted(types.collect())]
    return _dataset(fields, label, identifiers)


def _dataset(
    fields: Sequence[Field], label: str, identifiers: Collection[str]
) -> Dataset:
    label_column = next(field.column for field in fields if field.name == label)
    non_feature_columns = (
        field.column for field in fields if field.name in {label, *identifiers}
    )
    return Dataset(
        number=0,
        name="undeclared",
        fields=tuple(fields),
        delivered_as="csv",
        identifiers=tuple(
            column for column in non_feature_columns if column != label_column
        ),
        label=label_column,
    )


def _cast_and_validate(parsed: DataFrame, dataset: Dataset) -> DataFrame:
    """Add typed columns and `label`; reject records with an invalid label or null text feature."""

    def raw_expr(column: str) -> str:
        return f"if(reason IS NULL, nullif(get(fields, {dataset.columns.index(column)}), ''), NULL)"

    label = raw_expr(dataset.label)
    typed = parsed.selectExpr(
        "*",
        *(
            f"CAST({raw_expr(field.column)} AS {field.type}) {field.column}"
            for field in dataset.fields
        ),
        case_when({f"{label} IN ('No', '0')": "0L", f"{label} IN ('Yes', '1')": "1L"})
        + " AS label",
    )
    null_checks = {
        f"{column} IS NULL": "'null_text'" for column in dataset.text_features
    }
    return reject(typed, case_when({"label IS NULL": "'bad_label'"} | null_checks))


def _describe_schema(spark: SparkSession, dataset: Dataset) -> DataFrame:
    roles = {
        field.column: "text" if field.is_text else "numeric" for field in dataset.fields
    }
    roles |= dict.fromkeys(dataset.identifiers, "identifier") | {dataset.label: "label"}
    rows = (
        {"field_no": i, **asdict(field), "role": roles[field.column]}
        for i, field in enumerate(dataset.fields, start=1)
    )
    return local_table(spark, rows, _FIELDS_SCHEMA).coalesce(1)


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    """Append underscores to empty or duplicate names, comparing case-insensitively."""
    unique_names: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
