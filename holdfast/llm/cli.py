"""Corpus jobs on Spark. Each reads a Parquet table and writes a new one, so jobs can be chained."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame

from holdfast.llm import sentence_pieces
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.near_duplicates import Similarity, drop_near_duplicates
from holdfast.llm.neighbours import IndexSettings, build_index
from holdfast.llm.packing import assemble_sequences, pack_pieces
from holdfast.llm.pseudo_likelihood import train_masked_model
from holdfast.llm.quality import train_quality_model
from holdfast.llm.queries import END_OF_DOCUMENT, QUALITY_THRESHOLD, SEQUENCE_TOKENS
from holdfast.llm.repetition import drop_repetitive
from holdfast.llm.substring_dedup import drop_repeated_passages
from holdfast.llm.tokenizing import tokenize_into_pieces
from holdfast.llm.url_filter import classify_urls
from holdfast.runtime import build_session
from holdfast.sources.folders import exists


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each page by the longest rule that matches its URL."""
    return classify_urls(pages, rules)


def find_licenses(docs: DataFrame) -> DataFrame:
    """List the known licences that each document matches or contains."""
    return scan_licenses(docs)


def filter_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality model on the labels and keep documents scoring at or above the threshold."""
    return train_quality_model(docs, labels).keep_good(docs, threshold)


def filter_repetition(docs: DataFrame) -> DataFrame:
    """Filter out repetitive documents."""
    return drop_repetitive(docs)


def score_likelihood(docs: DataFrame) -> DataFrame:
    """Train a masked language model on the corpus and compute each document's perplexity."""
    return train_masked_model(docs).score(docs)


def dedup_documents(docs: DataFrame, percent: int = Similarity.percent) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(percent))


def dedup_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence in the corpus."""
    return drop_repeated_passages(docs, window_words)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Encode text as token IDs using a SentencePiece model file."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.load_model(model))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Decode token IDs to text using a SentencePiece model file."""
    return sentence_pieces.decode_documents(encoded, sentence_pieces.load_model(model))


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents using a tokenizer file and pack the token IDs into training sequences."""
    pieces_df = tokenize_into_pieces(docs, tokenizer, capacity, end_id)
    return assemble_sequences(pack_pieces(pieces_df, capacity))


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = IndexSettings.k
) -> DataFrame:
    """Index the embeddings and find the k nearest neighbours of each query."""
    return build_index(vectors, IndexSettings(k=k)).search(queries)


# A job's first parameter maps to `--input`; the rest map to CLI options of the same name.
JOBS = (
    judge_pages,
    find_licenses,
    filter_quality,
    filter_repetition,
    score_likelihood,
    dedup_documents,
    dedup_passages,
    encode,
    decode,
    pack,
    find_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, input_path, output_path = (
        options.pop(name) for name in ("job", "input", "output")
    )
    spark = build_session(f"holdfast {job.__name__}")
    if exists(spark, output_path):
        raise SystemExit(f"{output_path} exists already")
    for name, type_hint in get_type_hints(job).items():
        if type_hint is DataFrame and name in options:
            options[name] = spark.read.parquet(options[name])
    job(spark.read.parquet(input_path), **options).write.parquet(output_path)
    print(f"wrote {spark.read.parquet(output_path).count():,} rows to {output_path}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m holdfast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="a Parquet table")
        subparser.add_argument(
            "--output", required=True, help="a path that does not exist yet"
        )
        for param in list(inspect.signature(job, eval_str=True).parameters.values())[
            1:
        ]:
            flag = f"--{param.name.replace('_', '-')}"
            if param.annotation is DataFrame:
                subparser.add_argument(flag, required=True, help="a Parquet table")
            elif param.default is param.empty:
                subparser.add_argument(
                    flag, required=True, help="a file where the job is submitted"
                )
            else:
                kwargs = {"type": param.annotation, "default": param.default}
                subparser.add_argument(flag, **kwargs, help="default: %(default)s")
    return parser
