"""Finds licences by the digests of canonical texts, with built-in SQL functions alone.

The canonical form follows the SPDX matching guidelines. It is lower case, has no copyright lines,
list markers, punctuation or white space, and spells equivalent words one way. The digests of the
documents are hash-joined to those of the known licences. Only matches and one short row for each
document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.known_licenses import LICENSE_CATEGORIES, known_licenses
from holdfast.runtime import broadcast_if_small, checkpoint

# Spellings that mean the same in a licence, as they read without spaces and punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n©]*+"
_COPYRIGHT = r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|c\)[ \t]*\d{4}).*"
_RIGHTS_RESERVED = rf"(?:(\r?\n){_LINE_PREFIX}all rights reserved\.?)?"
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]+(?!\d)"
_LINE_BOILERPLATE = (
    rf"(?m)^{_LINE_PREFIX}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_MARKER})"
)


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Look up each entire text, and each of its paragraphs and lines, among known licences.

    Returns `doc_id`, the `digest` of the entire text, the `license_id` that the entire text is, the
    sorted and comma-separated `licenses` found anywhere in it, and the strictest of their `terms`.
    The notices that an entire licence quotes as examples do not count.

    `known` has a `license_id`, its `terms` and a `text`, and defaults to `known_licenses`. It may
    give a `digest`, as this function returns it, in place of a text.

    Where nothing is found, as in null and empty texts, `licenses` is empty and the other two are
    null. Of several licences with one text, the least id is the `license_id`. A null id is an id
    like any other, rows that repeat an id and a text are reported once, and other columns are
    ignored.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    entire = _remove_newlines(_normalize_lines(F.col("text")))
    strictness = F.array_position(
        F.lit(list(LICENSE_CATEGORIES)), F.col("terms")
    ).alias("strictness")
    given = F.col("digest") if "digest" in known.columns else None
    digest = F.when(entire != "", _digest(entire)).otherwise(given).alias("digest")
    digests = known.select("license_id", "terms", strictness, digest)

    lines = F.col("lines")
    paragraphs = F.transform(F.split(lines, "\n\n"), _remove_newlines)
    units = F.array_union(
        F.array(_remove_newlines(lines)), F.concat(paragraphs, F.split(lines, "\n"))
    )
    looked_up = (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("version"),
            _normalize_lines(F.col("text")).alias("lines"),
        )
        .select("doc_id", "version", F.posexplode(units).alias("place", "unit"))
        .select(
            "doc_id",
            "version",
            F.expr("place = 0 AS is_entire"),
            _digest(F.col("unit")),
        )
        .join(broadcast_if_small(checkpoint(digests.distinct())), "digest", "left")
    )
    found = looked_up.filter("is_entire OR license_id IS NOT NULL").groupBy(
        "doc_id", "version"
    )
    match = "struct(strictness, terms, license_id, is_entire)"
    found = found.agg(
        F.expr("min(digest) FILTER (WHERE is_entire) AS digest"),
        F.expr("min(license_id) FILTER (WHERE is_entire) AS license_id"),
        F.expr(
            f"collect_set({match}) FILTER (WHERE license_id IS NOT NULL) AS matches"
        ),
    )
    binding = F.expr("filter(matches, m -> m.is_entire OR license_id IS NULL)")
    return found.withColumn("matches", binding).selectExpr(
        *("doc_id", "digest", "license_id"),
        "array_join(sort_array(array_distinct(matches.license_id)), ',') AS licenses",
        "array_max(matches).terms AS terms",
    )


def _normalize_lines(text: Column) -> Column:
    """Only the letters, digits and line feeds of a text, without copyright lines and markers."""
    body = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), _LINE_BOILERPLATE, "$1"
    )
    return F.regexp_replace(
        F.replace(body, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _digest(unit: Column) -> Column:
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        unit = F.replace(unit, F.lit(variant), F.lit(spelling))
    return F.sha2(unit, 256).alias("digest")
