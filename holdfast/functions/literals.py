"""Helpers for safely rendering identifiers and literals as Spark SQL."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT = re.compile(r"[\w ,./-]*", re.ASCII)


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, hex-encoding unsafe text to avoid escaping and variable expansion."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def double(value: float | None) -> str:
    """Build a double literal that round-trips without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def case_when(branches: Mapping[str, object], otherwise: object = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching branch."""
    if not branches:
        return str(otherwise)
    clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches.items()
    )
    return f"CASE {clauses} ELSE {otherwise} END"


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates `value` once and binds it to `name` within `body`.

    Spark skips codegen for `body`, which keeps long, rarely taken branches out of the generated
    method that the JVM has to compile.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Comma-join the names whose conditions are true, giving an empty string if none match."""
    name_args = "".join(
        f", if({condition}, {text(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(','{name_args})"
