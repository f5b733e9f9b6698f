import shutil
from pathlib import Path

import pytest
from holdfast.operators.frames import aggregate
from holdfast.sources import folders
from holdfast.sources.incremental import AppendTable, UpsertTable
from tests.comparing import to_rows


def _create_counter_table(spark, path: str) -> UpsertTable:
    return UpsertTable(
        spark,
        path,
        "id bigint, n bigint",
        lambda df: aggregate(df, ["id"], "sum(n) AS n"),
    )


def test_append_inserts_only_new_keys_and_ignores_uncommitted_files(spark, output):
    table = AppendTable(spark, output, "id bigint", ["id"])
    assert table.read().count() == 0
    table.append(spark.range(3))
    uncommitted_dir = Path(output, "_temporary", "0", "task_1_0001_m_000000")
    uncommitted_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(output).glob("*.parquet")), uncommitted_dir / "part-left.parquet"
    )
    table.append(spark.range(5))
    assert sorted(to_rows(table.read())) == [(i,) for i in range(5)]


def test_merge_is_idempotent_per_batch_and_compacts_parts(spark, output):
    table = _create_counter_table(spark, output)
    for batch_id in (0, 1, 1, 2, 3, 0, 4, 5):
        table.merge(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
    assert dict(table.read().collect()) == {i: 6 - i for i in range(6)}
    assert (
        len(folders.list_names(spark, f"{output}/parts"))
        - len(table.superseded_parts())
        == 2
    )


def test_interrupted_merge_preserves_last_committed_state(spark, output, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    table = _create_counter_table(spark, output)
    batch_df = spark.range(1).selectExpr("id", "1L AS n")
    table.merge(batch_df, 0)
    with pytest.raises(Exception, match="lost"):
        table.merge(
            spark.range(9).selectExpr("id", "if(id < 8, 1L, raise_error('lost')) AS n"),
            1,
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_text", simulate_crash)
        table.merge(batch_df, 1)
    assert to_rows(table.read()) == [(0, 1)]
    table.merge(batch_df, 1)
    assert to_rows(table.read()) == [(0, 2)]


def test_commit_file_is_never_overwritten(spark, output):
    folders.create_text(spark, f"{output}/commit", "first")
    with pytest.raises(FileExistsError):
        folders.create_text(spark, f"{output}/commit", "second")
    assert folders.read_text(spark, f"{output}/commit") == "first"
