import os

import pytest

from holdfast.llm import cli, queries
from holdfast.runtime import local_table
from holdfast.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sorted_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_job(job: str, input_path: str, **options) -> str:
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([job, f"--input={input_path}", f"--output={tmp_path / job}", *flags])
        return str(tmp_path / job)

    return run_job


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_jobs_chain_from_documents_to_sequences(run, spark, output):
    text = random_text(1, 40)
    rows = [(1, text), (2, text), (3, "la " * 50), (4, f"{random_text(2, 40)} {text}")]
    documents(spark, rows).write.parquet(output)
    deduped_docs_path = run("dedup-documents", run("filter-repetition", output))
    deduped_passages_path = run("dedup-passages", deduped_docs_path, window_words=30)
    deduped_df = spark.read.parquet(deduped_passages_path).select("doc_id", "text")
    assert sorted_rows(deduped_df.collect()) == [
        (1, text),
        (4, f"{random_text(2, 40)} "),
    ]
    packed_path = run(
        "pack", deduped_passages_path, tokenizer=tokenizer_file("word_bpe_49k.json")
    )
    assert [
        sorted(row.doc_ids) for row in spark.read.parquet(packed_path).collect()
    ] == [[1, 4]]


def test_encode_decode_round_trips_and_existing_output_is_rejected(run, spark, output):
    documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(output)
    model_path = tokenizer_file("piece_bpe_32k.model")
    decoded_path = run(
        "decode", run("encode", output, model=model_path), model=model_path
    )
    assert sorted_rows(spark.read.parquet(decoded_path).collect()) == sorted_rows(
        enumerate(EDGE_CASE_TEXTS)
    )
    with pytest.raises(SystemExit, match="exists already"):
        run("encode", output, model=model_path)


def test_remaining_jobs_return_expected_row_counts_on_sample_tables(
    run, spark, tiny, output
):
    def count_output_rows(job: str, table: str, **options) -> int:
        return spark.read.parquet(run(job, table_path(tiny, table), **options)).count()

    def count_input_rows(table: str) -> int:
        return spark.read.parquet(table_path(tiny, table)).count()

    rules_df = local_table(
        spark, queries.URL_RULES, "verdict string, host string, path string"
    )
    rules_df.write.parquet(output)
    assert count_output_rows("judge-pages", "pages", rules=output) == count_input_rows(
        "pages"
    )
    assert (
        count_output_rows("find-licenses", "documents")
        == count_output_rows("score-likelihood", "documents")
        == 200
    )
    assert (
        130
        < count_output_rows(
            "filter-quality", "documents", labels=table_path(tiny, "labels")
        )
        < 200
    )
    queries_path = table_path(tiny, "embeddings")
    assert count_output_rows(
        "find-neighbours", "embeddings", queries=queries_path, k=3
    ) == 3 * count_input_rows("embeddings")
