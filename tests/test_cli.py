import pytest

from holdfast import SHOP, TELCO, cli
from holdfast.sources.tables import read_customers, table_path
from tests.builders import TELCO_HEADER, TELCO_LINE, shop, make_workbook, write_files


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(command: str, **options: str) -> str:
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([command, *flags])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_raw_files_to_drift_check(run, tiny, output):
    data_options = {"dataset": "telco", "input": table_path(tiny, "telco_files")}
    model_options = {"registry": f"{output}/registry", "output": f"{output}/jobs"}
    log_path = f"{output}/jobs/log"
    grids = '{"decision_tree": {"max_depth": [3]}}'

    assert "balanced_accuracy" in run(
        "train", **data_options, workspace=output, job_id="a", grids=grids
    )
    assert "new_version" in run("promote", workspace=output, job_id="b")
    assert "prediction" in run(
        "score", **data_options, **model_options, model_version="1"
    )
    run("serve", **model_options, source=table_path(tiny, "score_requests"))
    assert "decision_tree by" in run("status", workspace=output, log=log_path)
    assert "category" in run(
        "check-drift", **data_options, **model_options, log=log_path
    )
    assert "true" not in run("rescore", **model_options, log=log_path)


@pytest.mark.parametrize(
    "command, options, shown",
    [
        ("ingest", "dataset input output", "bad_line"),
        ("export", "dataset input output", "count"),
        ("merge", "dataset input output", "202407"),
        ("prepare", "dataset input output", "percent_of_rows"),
        ("evaluate", "dataset input registry output", "balanced_accuracy"),
        ("sensitivity", "dataset input log registry output", "statistic_after"),
        ("profile-days", "dataset log output day", "2025-01-06"),
        ("log-status", "source output", "newest_log_id"),
        ("query", "name data output", "percentage"),
    ],
)
def test_commands_print_results(command, options, shown, run, tiny, output):
    log_path = table_path(tiny, "prediction_log")
    values = {
        "dataset": "telco",
        "input": table_path(tiny, "telco_files"),
        "output": output,
    }
    values |= {
        "registry": tiny,
        "log": log_path,
        "source": log_path,
        "day": "2025-01-08",
    }
    values |= {"name": "class_balance", "data": tiny}
    assert shown in run(command, **{name: values[name] for name in options.split()})


def test_train_test_split_is_exact_for_ingested_duplicate_ids(
    run, spark, tmp_path, output
):
    customers = [shop(customer_id=i % 7, churn=i % 2, tenure=i % 2) for i in range(101)]
    sheet = [SHOP.header, *(list(customer.values()) for customer in customers)]
    input_dir = write_files(
        tmp_path / "in", {"a.xlsx": make_workbook({"E Comm": sheet})}
    )
    run("ingest", dataset="shop", input=input_dir, output=output)
    train_options = {"job_id": "a", "grids": '{"decision_tree": {"max_depth": [2]}}'}
    run(
        "train",
        dataset="shop",
        input=f"{output}/records",
        workspace=output,
        **train_options,
    )
    subset_counts_df = (
        spark.read.parquet(f"{output}/shop/predictions").groupBy("subset").count()
    )
    assert dict(subset_counts_df.collect()) == {"train": 80, "test": 21}


def test_merged_records_are_scored_once_per_customer(run, spark, tiny, output):
    run(
        "merge",
        dataset="telco",
        input=table_path(tiny, "telco_customers"),
        output=output,
    )
    run(
        "score",
        dataset="telco",
        input=f"{output}/latest_records",
        registry=tiny,
        output=output,
    )
    n_customers = (
        read_customers(spark, tiny, TELCO).select(TELCO.key).distinct().count()
    )
    assert spark.read.parquet(f"{output}/predictions").count() == n_customers > 0


def test_rejected_rows_and_files_are_quarantined(run, spark, tmp_path, output, caplog):
    files = {"good.csv": f"{TELCO_HEADER}\n{TELCO_LINE}\nshort", "bad.csv": "no header"}
    run(
        "export",
        dataset="telco",
        input=write_files(tmp_path / "in", files),
        output=output,
    )
    reasons = spark.read.parquet(f"{output}/quarantine").select("reason").collect()
    assert sorted(reasons) == [("wrong_field_count",), ("wrong_header",)]
    assert "left out of the telco delivery" in caplog.text


@pytest.mark.parametrize("command", ["score", "evaluate"])
def test_fails_when_input_has_no_valid_files(
    command, run, tiny, tmp_path, output, capsys
):
    input_dir = write_files(tmp_path / "in", {"a.csv": "a;b", "b.csv": ""})
    with pytest.raises(SystemExit):
        run(command, dataset="telco", input=input_dir, registry=tiny, output=output)
    assert "none of the 2 files" in capsys.readouterr().err


def test_unknown_dataset_is_rejected(run):
    with pytest.raises(SystemExit):
        run("explore", dataset="bank", input="in", output="out")


def test_missing_input_error_includes_path(run, output, capsys):
    with pytest.raises(SystemExit):
        run("explore", dataset="shop", input=f"{output}/absent", output=output)
    assert "absent does not exist" in capsys.readouterr().err
