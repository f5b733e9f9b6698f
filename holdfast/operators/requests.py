"""Request routing, validation and scoring for the scoring service.

These row-wise transformations work on both batch and streaming DataFrames. They need no shuffle,
unless a model has so many categories that it requires a lookup join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.datasets import DATASETS, SHOP, TELCO, Dataset, Field
from holdfast.functions.literals import case_when, let, text, string_array
from holdfast.learning.model import Model, Signature, score_by_case, score_by_version
from holdfast.operators.frames import compute_once
from holdfast.sources.payloads import parse_payloads, qualify_field

# Model-specific endpoints, and the maximum number of keys in a telco request.
ENDPOINTS = {"/v1/predict": SHOP, "/v2/predict": TELCO}
MAX_TELCO_KEYS = len(TELCO.fields)

_FEATURES = [
    qualify_field(dataset, field)
    for dataset in DATASETS
    for field in dataset.feature_fields
]
_VALUES = [field.column for field in _FEATURES]
# ID and label fields are optional in any request.
_OPTIONAL_KEYS = sorted(
    {
        field.name
        for d in DATASETS
        for field in d.fields
        if field not in d.feature_fields
    }
)
_N_KEYS = "array_size(array_distinct(keys))"


@dataclass(frozen=True)
class Deployment:
    """A deployed model version. If `since` is set, it serves only requests sent at or after it."""

    model_version: int
    signature: Signature
    since: datetime | None = None


def route_requests(requests: DataFrame) -> DataFrame:
    """Add `n_keys` and the preferred `dataset`, chosen by endpoint or otherwise by key count."""
    return (
        parse_payloads(requests, [])
        .selectExpr(*requests.columns, f"{_N_KEYS} AS n_keys")
        .selectExpr("*", f"{_preferred_dataset('n_keys')} AS dataset")
    )


def match_deployments(
    requests: DataFrame, deployments: Sequence[Deployment]
) -> DataFrame:
    """Match each request to a deployment by payload schema, regardless of the model it targeted.

    The dataset's highest version that was active when the request was sent applies. An accepted
    request gets `dataset`, `model_version` and `fell_back`. A rejected request gets the first
    applicable `reason`: 'malformed', 'wrong_fields', 'wrong_type', 'no_model' or
    'unknown_category'. The typed feature columns are retained for `answer`.
    """
    widened_fields = [
        field if field.is_text else replace(field, type="double") for field in _FEATURES
    ]
    feature_keys = f"sort_array(array_except(keys, {string_array(_OPTIONAL_KEYS)}))"
    schema_cases = {
        f"sent = {string_array(sorted(field.name for field in d.feature_fields))}": f"{d.number}L"
        for d in DATASETS
    }
    parsed = compute_once(
        parse_payloads(requests, widened_fields),
        [*requests.columns, *_VALUES, "is_object", "has_wrong_type"],
        _shape=let("sent", feature_keys, case_when(schema_cases)),
        _n_keys=_N_KEYS,
    )

    version_cases, scorable_cases = {}, {}
    for deployment in sorted(deployments, key=lambda d: d.model_version, reverse=True):
        version = f"{deployment.model_version}L"
        parsed = deployment.signature.looked_up(parsed, _qualified_column)
        version_cases.setdefault(_deployment_condition(deployment), version)
        scorable_cases[f"version = {version}"] = deployment.signature.is_scorable(
            _qualified_column
        )
    rejection_cases = {
        "NOT is_object": "'malformed'",
        "_shape IS NULL": "'wrong_fields'",
        "has_wrong_type": "'wrong_type'",
        "version IS NULL": "'no_model'",
        f"NOT {case_when(scorable_cases, 'false')}": "'unknown_category'",
    }
    versioned = parsed.selectExpr(
        "*", f"{case_when(version_cases, 'bigint(NULL)')} AS _version"
    )
    reason = let("version", "_version", case_when(rejection_cases))
    return compute_once(versioned, versioned.columns, reason=reason).selectExpr(
        *requests.columns,
        "reason",
        "if(reason IS NULL, _shape, NULL) AS dataset",
        "if(reason IS NULL, _version, NULL) AS model_version",
        f"if(reason IS NULL, _shape <> {_preferred_dataset('_n_keys')}, NULL) AS fell_back",
        *_VALUES,
    )


def answer(accepted: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Add `probability` and `prediction` using each accepted request's matched model version."""
    model_cases = {
        f"model_version = {version}": model for version, model in models.items()
    }
    return score_by_case(accepted, model_cases, _qualified_column).drop(*_VALUES)


def rescore(log_entries: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Rescore logged payloads with one model per dataset, keyed by version number.

    Log entries were already accepted, so they are not revalidated for extra or missing keys.
    Numbers that cannot be parsed are imputed with the fill value.
    """
    version_expr = case_when(
        {
            f"dataset = {m.dataset.number}": f"{version}L"
            for version, m in models.items()
        }
    )
    parsed = parse_payloads(log_entries, _FEATURES).selectExpr(
        *log_entries.columns, f"{version_expr} AS model_version", *_VALUES
    )
    return score_by_version(parsed, models, _qualified_column).drop(*_VALUES)


def _qualified_column(dataset: Dataset, field: Field) -> str:
    return qualify_field(dataset, field).column


def _preferred_dataset(n_keys: str) -> str:
    by_endpoint = {
        f"endpoint = {text(path)}": f"{d.number}L" for path, d in ENDPOINTS.items()
    }
    by_key_count = {
        f"{n_keys} <= {MAX_TELCO_KEYS}": f"{TELCO.number}L",
        f"{n_keys} > {MAX_TELCO_KEYS}": f"{SHOP.number}L",
    }
    return case_when(by_endpoint | by_key_count)


def _deployment_condition(deployment: Deployment) -> str:
    condition = f"_shape = {deployment.signature.dataset.number}"
    if deployment.since is None:
        return condition
    return f"{condition} AND sent_at >= TIMESTAMP_NTZ '{deployment.since.isoformat()}'"
