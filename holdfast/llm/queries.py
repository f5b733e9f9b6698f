"""Predefined queries that each apply one operator to a full table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.licenses import scan_licenses
from holdfast.llm.near_duplicates import Similarity, find_near_duplicates
from holdfast.llm.neighbours import build_index
from holdfast.llm.packing import pack_pieces
from holdfast.llm.pseudo_likelihood import train_masked_model
from holdfast.llm.quality import QualityModel, train_quality_model
from holdfast.llm.repetition import measure_repetition
from holdfast.llm.sentence_pieces import encode_documents, load_model
from holdfast.llm.substring_dedup import find_repeated_passages
from holdfast.llm.tokenizing import tokenize_into_pieces
from holdfast.llm.url_filter import classify_urls
from holdfast.runtime import local_table, repartition_if_small
from holdfast.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)

_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on the folder's labeled documents, excluding the 20% holdout set."""
    labels = spark.read.parquet(table_path(folder, "labels")).filter(f"NOT {_HELD_OUT}")
    return train_quality_model(read_documents(spark, folder), labels)


def build_packing_plan(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assign document pieces to packed sequences, replacing their token ids with a checksum."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_folder, "word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with_checksums = pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return build_index(vectors).search(vectors.filter("vec_id % 100 = 0"))


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, their count, and whether the text round-trips."""
    model = load_model(_resolve_tokenizer_path(tokenizer_folder, "piece_bpe_32k.model"))
    encoded = encode_documents(_read_texts(spark, folder), model)
    return encoded.selectExpr("*", "bigint(nvl(array_size(ids), 0)) AS n_pieces")


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read_texts(spark, folder)
    return train_masked_model(docs).score(docs)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find known licenses that match an entire document or one of its paragraphs or lines."""
    return scan_licenses(_read_texts(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = fit_quality_model(spark, folder).score(_read_texts(spark, folder))
    return scores.selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document by substring deduplication, and hash the rest."""
    normalized_text = r"trim(regexp_replace(text, r'[ \t-\r]{2,}|[\t-\r]', ' '))"
    return find_repeated_passages(read_documents(spark, folder)).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with at least 85% similarity."""
    return find_near_duplicates(_read_texts(spark, folder), Similarity(percent=85))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return measure_repetition(_read_texts(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_plan(_read_texts(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's longest matching rule in `URL_RULES` and whether the page is allowed."""
    rules = local_table(spark, URL_RULES, "verdict string, host string, path string")
    return classify_urls(spark.read.parquet(table_path(folder, "pages")), rules)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_documents(spark, folder).select("doc_id", "text"))


def _resolve_tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
