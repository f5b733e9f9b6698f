"""Builders for small test inputs. All customers, requests and files are synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.datasets import SHOP, TELCO, Dataset
from holdfast.sources.tables import SCHEMAS

NAN = float("nan")
TELCO_HEADER = ",".join(TELCO.header)
QUOTED_TELCO_HEADER = ",".join(f'"{name}"' for name in TELCO.header)
TELCO_LINE = "202407,1,F,No,Yes,12,Yes,No,Yes,No,50.5,600.25,No"

_SHOP_VALUES = (
    1,
    0,
    4.0,
    "Desktop",
    1,
    12.0,
    "Bank Card",
    "F",
    3.0,
    3,
    "Apparel",
    3,
    "Wed",
    4,
    0,
)
_SHOP_ORDERS = (12.0, 1.0, 4.0, 5.0, 80.5)
_TELCO_VALUES = (
    202407,
    1,
    "F",
    "No",
    "Yes",
    12,
    "Yes",
    "No",
    "Yes",
    "No",
    50.5,
    600.25,
    "No",
)
_OOXML_NAMESPACE = "http://schemas.openxmlformats.org"


def shop(**overrides) -> dict:
    return dict(zip(SHOP.columns, _SHOP_VALUES + _SHOP_ORDERS)) | overrides


def telco(**overrides) -> dict:
    return dict(zip(TELCO.columns, _TELCO_VALUES)) | overrides


def payload(dataset: Dataset, without: Sequence[str] = (), **overrides) -> str:
    """Build a JSON request body. `overrides` and `without` use field names, not column names."""
    customer = shop() if dataset is SHOP else telco()
    fields = {
        field.name: customer[field.column] for field in dataset.fields
    } | overrides
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    )


def make_request(
    request_id: int, body: str | None, sent_at="2025-03-30T02:30", **overrides
) -> dict:
    row = {
        "request_id": request_id,
        "sent_at": datetime.fromisoformat(sent_at),
        "payload": body,
    }
    return row | {"caller_id": 7, "endpoint": "/predict"} | overrides


def entry(
    log_id: str, logged_at: str, prediction: int = 0, dataset=SHOP, **fields
) -> dict:
    return {
        "log_id": log_id,
        "logged_at": datetime.fromisoformat(logged_at),
        "dataset": dataset.number,
        "payload": payload(dataset, **fields),
        "prediction": prediction,
    }


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file using the named table's schema. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(path)


def write_files(path: Path, files: Mapping[str, bytes | str]) -> str:
    path.mkdir()
    for name, content in files.items():
        (path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(path)


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_strings: bool = True
) -> bytes:
    """Build an .xlsx file with the given rows on each sheet. Cells set to None are omitted."""
    strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{strings.setdefault(value, len(strings))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    xmlns = f'xmlns="{_OOXML_NAMESPACE}/spreadsheetml/2006/main"'
    rels_ns = f"{_OOXML_NAMESPACE}/officeDocument/2006/relationships"
    parts, sheets_xml, rels_xml = {}, "", ""
    for i, (name, rows) in enumerate(sheets.items()):
        rows_xml = ""
        for row_no, row in enumerate(rows, start=1):
            cells = (
                render_cell(f"{chr(65 + column)}{row_no}", value)
                for column, value in enumerate(row)
            )
            rows_xml += f'<row r="{row_no}">{"".join(cells)}</row>'
        parts[f"xl/s{i}.xml"] = (
            f"<worksheet {xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
        rels_xml += (
            f'<Relationship Id="r{i}" Type="{rels_ns}/worksheet" Target="s{i}.xml"/>'
        )
    if shared_strings:
        runs = (
            f"<r><t>{escape(s[:1])}</t></r><r><t>{escape(s[1:])}</t></r>"
            for s in strings
        )
        parts["xl/strings.xml"] = (
            f"<sst {xmlns}>{''.join(f'<si>{r}</si>' for r in runs)}</sst>"
        )
        rels_xml += f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"/>'
    sheets_xml = f"<sheets>{sheets_xml}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook {xmlns} xmlns:r="{rels_ns}">{sheets_xml}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
