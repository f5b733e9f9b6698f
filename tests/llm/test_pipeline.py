import pytest

import corpus_pipeline
from holdfast.llm import queries
from holdfast.runtime import materialize
from holdfast.sources.tables import table_path
from tests.llm.corpus import documents, replace_words, split_words


@pytest.fixture(scope="module")
def clean(spark, small) -> list[str]:
    """Return high-quality sample texts with no 5-gram repeated within or across them."""
    docs_df = queries.read_documents(spark, small).filter(
        "n_chars BETWEEN 2000 AND 4000"
    )
    high_quality_df = spark.read.parquet(table_path(small, "labels")).filter(
        "quality = 1"
    )
    texts, seen = [], set()
    for row in docs_df.join(high_quality_df, "doc_id").orderBy("doc_id").collect():
        words = split_words(row.text)
        ngrams = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        if len(ngrams) == len(words) - 4 and not ngrams & seen:
            texts.append(row.text)
            seen |= ngrams
    return texts[:6]


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    clean, spark, small
):
    # Synthetic cases: low quality, repetition, exact and near duplicates, and a duplicated passage.
    dirty_texts = {
        10: " ".join(f"{word}$$$" for word in clean[0].split()),
        11: f"{clean[4]}\n{clean[4]}",
        12: clean[0],
        13: replace_words(clean[1], [50, 150], "x"),
        14: f"{clean[5]}\n{' '.join(clean[2].split()[20:80])}",
    }
    rows = [
        *enumerate(clean[:4]),
        *dirty_texts.items(),
        (3, clean[3]),
        (20, None),
        (21, ""),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    columns, remaining_ids = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, small))
        assert docs_df.columns == columns
        remaining_ids.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id < 20").collect())
        )
    assert remaining_ids == [
        [0, 1, 2, 3, 3, 11, 12, 13, 14],
        [0, 1, 2, 3, 3, 12, 13, 14],
        [0, 1, 2, 3, 14],
        [0, 1, 2, 3, 14],
    ]
    final_rows = docs_df.orderBy("doc_id").collect()
    assert [row.text for row in final_rows] == [*clean[:4], f"{clean[5]}\n"]
    assert all(row.n_chars == len(row.text) for row in final_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(name, stage, spark, tiny):
    assert not stage(
        spark, queries.read_documents(spark, tiny).limit(0), tiny
    ).collect()


def test_pipeline_packs_most_sample_documents(spark, tiny):
    packed_df = corpus_pipeline.run(spark, tiny)
    n_documents = packed_df.select("doc_id").distinct().count()
    assert 130 < packed_df.filter("piece = 0").count() == n_documents < 180
    assert packed_df.filter("offset + length > 2048").isEmpty()
