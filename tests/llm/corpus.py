"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "no\xa0break or\x1cseparator\x85here",
    "Ünï ÜNÏ 語 📱 é \x00 ▁ <|endoftext|>",
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    a b bucket component component_id count found ids kept label length measures n_words node
    offset others passages row score sequence_id shingles sketch source_id start
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, n_distinct: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of `(doc_id, text)` rows, with extra columns to test name collisions."""
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    df = local_table(spark, records, "doc_id bigint, text string").repartition(
        partitions
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
