"""Tests for scoring, merging and preparing data directly from raw files. All files are synthetic."""

import pytest
from holdfast.operators.cleaning import SchemaError
from holdfast.plans.undeclared import (
    load_inferred_encoder,
    prepare_with_inferred_schema,
)
from holdfast.queries.cleaning import prepare_undeclared_csv
from holdfast.runtime import local_table
from tests.builders import telco, write_files, write_rows
from tests.comparing import assert_same_rows, to_rows


def _build_csv_line(**overrides) -> str:
    return ",".join(
        "" if value is None else str(value) for value in telco(**overrides).values()
    )


def _drop_label_column(*lines: str) -> str:
    return "\n".join(line.rpartition(",")[0] for line in lines)


def _predict_probability(spark, registry, dataset, customer: dict) -> float:
    customer_df = local_table(spark, [customer], dataset.schema)
    return registry.load(registry.find(dataset)).score(customer_df).first().probability


def test_schema_is_inferred_from_all_values(spark, tmp_path, output):
    header = 'Id,"Plan, name",Seats,seats,Left'
    files = {
        "a.csv": "\n".join(
            [header, *[""] * 400, "1,b,2,7,Yes", '2,"a ""x""",,,0', '3,"open', "4"]
        ),
        "b.csv": f"\N{BYTE ORDER MARK}{header}\r\n5,b,5,8,No\r\n6,c,1,0.5,maybe\r\n7,,9,9,1\r\n",
        "other.csv": "Id;Left\n1;No",
        "empty.csv": "",
    }
    input_dir = write_files(tmp_path / "in", files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    try:
        tables = prepare_with_inferred_schema(spark, input_dir, "Left", ["Id"], output)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert_same_rows(
        to_rows(tables["training"].select("line_no", "label", "features")),
        [(402, 1, [1.0, 2.0, 7.0]), (403, 0, [0.0, 3.5, 7.5]), (2, 0, [1.0, 5.0, 8.0])],
    )
    assert tables["records"].count() == 5 and tables["records"].dtypes[:5] == [
        *(("Id", "bigint"), ("Plan, name", "string"), ("Seats", "bigint")),
        *(("seats_", "double"), ("Left", "string")),
    ]
    assert sorted(row.reason for row in tables["quarantine"].collect()) == [
        *("bad_label", "broken_quotes", "null_text", "wrong_field_count"),
        *("wrong_header", "wrong_header"),
    ]
    encoder = load_inferred_encoder(spark, output)
    new_df = local_table(spark, [{"c2": "b"}], encoder.dataset.schema)
    assert to_rows(encoder.transform(new_df).select(*encoder.dataset.features)) == [
        (1, 3.5, 7.5)
    ]
    with pytest.raises(SchemaError, match="Churn"):
        prepare_with_inferred_schema(spark, input_dir, "Churn", [], output)


def test_header_frequency_tie_resolves_to_first_file(spark, tmp_path):
    csv_texts = {
        3: "x,Churn\n1,Yes",
        2: "n,Churn,big\n 1,1,99999999999999999999\n\n2,0,\n",
        1: "\nx",
    }
    files = (
        {"file_id": file_id, "file_name": "f", "csv_text": text}
        for file_id, text in csv_texts.items()
    )
    write_rows(tmp_path / "telco_files.parquet", "telco_files", files)
    assert_same_rows(
        to_rows(prepare_undeclared_csv(spark, str(tmp_path))),
        [
            (2, 2, 1, "string,double", [0.0, 1e20]),
            (2, 4, 0, "string,double", [1.0, 1e20]),
        ],
    )
    write_rows(tmp_path / "none" / "telco_files.parquet", "telco_files", [])
    assert prepare_undeclared_csv(spark, str(tmp_path / "none")).isEmpty()
