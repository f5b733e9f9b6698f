"""Rule-based URL filtering using Bloom filter cascades instead of joins.

A rule's key is its host concatenated with its path. Each URL expands to the candidate keys of all
rules that could match it. One cascade, built over every candidate key in the corpus, identifies
the rule keys; a second, built over the rules, identifies the allow rules. Pages are classified
without a shuffle, so skew (such as one host with a third of all pages) adds no cost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import list_offsets, to_lists
from holdfast.llm.bloom_cascade import build_cascade
from holdfast.runtime import broadcast, checkpoint

_UNLISTED, _BLOCKED, _ALLOWED = range(3)
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each row of `pages`, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches URLs on its host and all
    subdomains by path prefix. The longest rule takes precedence, with ties going to the longer host
    and then to a block rule. Any verdict other than `allow` blocks. A null rule path is treated as
    empty, and rules without a host are ignored. Unmatched pages get `default`.

    The host follows the URL's first `://` and is ASCII-lowercased. The path excludes any query or
    fragment. Both are empty if `url` is null or has no `://`. There is no URL length limit. Rows
    with a null `page_id` and duplicates are classified as usual; other columns are ignored.
    """
    rules = rules.selectExpr(
        f"{_ascii_lower('host')} AS host", "nvl(path, '') AS path", "verdict"
    )
    rules = rules.filter("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
    all_allow = F.expr("bool_and(verdict <=> 'allow') AS allows")
    rules = checkpoint(
        rules.groupBy("host", "path", F.expr("host || path AS key")).agg(all_allow)
    )

    keyed_df = _with_join_keys(pages, rules)
    rule_cascade = build_cascade(
        rules.select("key"), keyed_df.selectExpr("explode(keys) AS key")
    )
    allow_cascade = build_cascade(
        rules.filter("allows").select("key"), rules.select("key")
    )
    cascades = broadcast(pages.sparkSession, (rule_cascade, allow_cascade))

    def classify_keys(key_lists):
        keys = key_lists.flatten().dictionary_encode()
        is_listed, is_allowed = (
            cascade.contains(keys.dictionary) for cascade in cascades.value
        )
        codes = np.select([~is_listed, is_allowed], [_UNLISTED, _ALLOWED], _BLOCKED)
        return to_lists(codes[keys.indices.to_numpy()], list_offsets(key_lists))

    rank_sql = (
        "struct(length(key) AS size, instr(key || '/', '/') AS host_size, key, code)"
    )
    matches_sql = f"zip_with(keys, codes, (key, code) -> if(code = {_UNLISTED}, NULL, {rank_sql}))"
    classified_df = keyed_df.withColumn(
        "codes", F.arrow_udf(classify_keys, "array<bigint>")("keys")
    )
    classified_df = classified_df.withColumn(
        "best", F.expr(f"array_max({matches_sql})")
    )
    code = F.col("best.code")
    verdict = (
        F.when(code == _ALLOWED, "allow")
        .when(code == _BLOCKED, "block")
        .otherwise(default)
    )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        F.col("best.key").alias("rule"),
        verdict.alias("verdict"),
    )


def _with_join_keys(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each URL and add candidate keys for the host depths and path lengths in `rules`."""
    sizes_df = rules.selectExpr(
        "size(split(host, '[.]')) AS depth", "length(path) AS length"
    )
    depths, lengths = sizes_df.agg(
        F.collect_set("depth"), F.collect_set("length")
    ).first()
    host, path = (
        f"regexp_extract(nvl(url, ''), '://([^/?#]*)([^?#]*)', {i})" for i in (1, 2)
    )
    parsed_df = pages.selectExpr(
        "page_id", f"{_ascii_lower(host)} AS host", f"{path} AS path"
    )
    lengths_sql = f"filter({_int_array(lengths)}, n -> n <= length(path))"
    keys_sql = f"transform({lengths_sql}, n -> substring_index(host, '.', -depth) || left(path, n))"
    return parsed_df.selectExpr(
        "*", f"flatten(transform({_int_array(depths)}, depth -> {keys_sql})) AS keys"
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_ALPHABET.upper()}', '{_ALPHABET}')"


def _int_array(values: list[int]) -> str:
    return f"CAST(array({', '.join(map(str, sorted(values)))}) AS ARRAY<INT>)"
