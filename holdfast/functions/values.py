"""Scalar expressions for missing values, encoding, binning, hour truncation and seeded hashing."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping

from holdfast.functions.literals import double, quoted, text, string_array

_CODES_PER_MAP = 16


def present(column: str, data_type: str) -> str:
    """Convert NaN to null so that missing values have a single representation."""
    quoted_column = quoted(column)
    return (
        f"nanvl({quoted_column}, NULL)"
        if data_type in ("double", "float")
        else quoted_column
    )


def fill_missing(value: str, fill_value: float | None) -> str:
    """Cast `value` to double, replacing null and NaN with `fill_value`."""
    return f"coalesce(nanvl(CAST({value} AS DOUBLE), NULL), {double(fill_value)})"


def label_code(label: str, data_type: str) -> str:
    """Encode the label as 1 for churned, 0 for retained and null for any other value."""
    retained, churned = ("'No'", "'Yes'") if data_type == "string" else ("0", "1")
    return f"CASE {label} WHEN {retained} THEN 0L WHEN {churned} THEN 1L END"


def category_code(value: str, codes: Mapping[str, int]) -> str:
    """Look up a category's code as a double, or null if the category is unknown.

    Spark map lookups are linear scans, so large mappings are hash-bucketed into smaller maps.
    """
    if len(codes) <= _CODES_PER_MAP:
        code_array = (
            f"CAST(array({', '.join(map(str, codes.values()))}) AS ARRAY<DOUBLE>)"
        )
        return f"map_from_arrays({string_array(codes)}, {code_array})[{value}]"
    buckets = [{} for _ in range(2 * len(codes) // _CODES_PER_MAP)]
    for category, code in codes.items():
        buckets[zlib.crc32(category.encode()) % len(buckets)][category] = code
    buckets_sql = (
        f"from_json({text(json.dumps(buckets))}, 'array<map<string, double>>')"
    )
    return f"{buckets_sql}[int(crc32({value}) % {len(buckets)})][{value}]"


def equal_width_bin(value: str, low: str, high: str, bins: int) -> str:
    """Compute the zero-based equal-width bin index of `value`. The last bin includes `high`."""
    bin_index = f"CAST(floor({bins} * ({value} - {low}) / ({high} - {low})) AS INT)"
    return f"if({high} = {low}, 0, least({bin_index}, {bins - 1}))"


def hour_start(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would apply the session time zone."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(to_date({timestamp}) AS TIMESTAMP_NTZ))"


def draw(seed: int, salt: str, *key_exprs: str) -> str:
    """Hash the seed, salt and key expressions into a deterministic pseudo-random bigint.

    Unlike `rand`, the result is stable across task retries and independent of partitioning.
    """
    return f"xxhash64({seed}L, {text(salt)}, {', '.join(key_exprs)})"
