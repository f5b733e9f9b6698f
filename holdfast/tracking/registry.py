"""The model registry: numbered versions, each with its feature encoding and trees.

A registry is a directory with three tables. `model_features` and `model_nodes` hold the artifacts
and `model_versions` holds the metadata. The metadata row is written last, so a registered version
is always complete. Categories too numerous to fit in memory go in a fourth, `model_categories`.

A run whose model is stored externally can be registered with a size of 0. It is assigned a version
number but is never served.
"""

from __future__ import annotations

import logging
import math
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from holdfast.datasets import Dataset, find_dataset
from holdfast.learning.model import CLASSIFIERS, MAX_NODES, Model, Signature
from holdfast.learning.trees import Node, Tree, build_tree
from holdfast.operators.frames import aggregate, union_all
from holdfast.runtime import collect_bounded, local_table, run_concurrently
from holdfast.sources import folders
from holdfast.sources.incremental import AppendTable
from holdfast.sources.tables import SCHEMAS, read_table, table_path

logger = logging.getLogger(__name__)

MAX_VERSIONS = 1_000_000

_ARTIFACTS = ("model_features", "model_nodes")
_NODE_COLUMNS = ("feature_no", "threshold", "left_no", "right_no", "leaf_value", "gain")


class ModelLoadError(LookupError):
    """Raised when a version is not in the registry or its artifacts are incomplete."""


@dataclass(frozen=True, order=True)
class Version:
    """A row of `model_versions`. All datasets share one sequence of version numbers."""

    model_version: int
    dataset: int
    classifier: str
    run_id: str
    model_uuid: str
    model_size_bytes: int
    created_at: datetime

    @property
    def has_model(self) -> bool:
        return self.model_size_bytes != 0


@dataclass(frozen=True)
class RegistrationRequest:
    """A run to register. Omit `model` to record only the metadata of an externally stored model."""

    dataset: int
    classifier: str
    run_id: str
    model: Model | None = None

    @classmethod
    def of(cls, model: Model, run_id: str) -> RegistrationRequest:
        return cls(model.dataset.number, model.classifier, run_id, model)


class ModelRegistry:
    """Reads and writes the registry in `folder`. Only one application may publish at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        path = table_path(folder, "model_versions")
        schema = SCHEMAS["model_versions"]
        self._listing = AppendTable(spark, path, schema, key=["model_version"])
        self._publishing = threading.Lock()

    def versions(self) -> list[Version]:
        """Return all versions, oldest first."""
        if not folders.exists(self.spark, self._listing.path):
            return []
        rows = collect_bounded(self._listing.read(), MAX_VERSIONS, "model versions")
        return sorted(Version(*row) for row in rows)

    def servable(self) -> list[Version]:
        """Return the versions with a model, oldest first. Warn if a dataset's latest has none."""
        versions = self.versions()
        for latest in {version.dataset: version for version in versions}.values():
            if not latest.has_model:
                logger.warning(
                    "version %d has no model and is passed over", latest.model_version
                )
        return [version for version in versions if version.has_model]

    def find(self, dataset: Dataset, model_version: int | None = None) -> Version:
        """Return the given version for a dataset, defaulting to its latest servable version."""
        versions = self.servable() if model_version is None else self.versions()
        return self._pick(versions, dataset, model_version)

    def current(self) -> list[Version]:
        """Return the latest servable version per dataset. Raise if the registry has none."""
        if versions := self.servable():
            return list({version.dataset: version for version in versions}.values())
        raise ModelLoadError(f"{self.folder} has no versions with a model")

    def current_of(self, datasets: Iterable[Dataset]) -> list[Version]:
        """Return the latest servable version for each given dataset. Raise if any has none."""
        versions = self.servable()
        return [self._pick(versions, dataset, None) for dataset in datasets]

    def load(self, version: Version) -> Model:
        return self.load_all([version])[version.model_version]

    def load_all(self, versions: Sequence[Version]) -> dict[int, Model]:
        """Load models keyed by version number, reading each table once."""
        signatures, nodes = run_concurrently(
            [
                partial(self.signatures, versions),
                partial(self._rows, "model_nodes", versions),
            ]
        )
        models = {}
        for version in versions:
            version_no = version.model_version
            if version.classifier not in CLASSIFIERS:
                raise ModelLoadError(
                    f"version {version_no} is a {version.classifier!r}"
                )
            models[version_no] = Model(
                version.classifier,
                signatures[version_no],
                _build_trees(nodes[version_no]),
            )
        return models

    def signatures(self, versions: Sequence[Version]) -> dict[int, Signature]:
        """Load only the feature encodings, keyed by version number."""
        features = self._rows("model_features", versions)
        return {
            v.model_version: _build_signature(
                v, features[v.model_version], self._category_table
            )
            for v in versions
        }

    def submissions_of(self, run_ids: Sequence[str]) -> list[RegistrationRequest]:
        """Load the given runs' models as registration requests for another registry."""
        by_run_id = {version.run_id: version for version in self.versions()}
        if missing := [run_id for run_id in run_ids if run_id not in by_run_id]:
            raise ModelLoadError(f"{self.folder} has no model of the runs {missing}")
        models = self.load_all([by_run_id[run_id] for run_id in run_ids])
        return [
            RegistrationRequest.of(models[by_run_id[run_id].model_version], run_id)
            for run_id in run_ids
        ]

    def publish(
        self, requests: Sequence[RegistrationRequest], job_id: str
    ) -> list[Version]:
        """Register the requests as new versions, in order.

        Model IDs are derived from `job_id` and the run ID, so publishing is idempotent per job: a
        resumed job gets its existing versions back, while a later job can register the run again.
        """
        model_ids = [
            uuid.uuid5(uuid.NAMESPACE_OID, f"{job_id}/{r.run_id}").hex for r in requests
        ]
        with self._publishing:
            versions = self.versions()
            by_uuid = {version.model_uuid: version for version in versions}
            version_no, now = versions[-1].model_version if versions else 0, utc_now()
            added = {}
            for model_id, request in zip(model_ids, requests):
                if model_id not in by_uuid:
                    version_no += 1
                    size = _size_in_bytes(request.model) if request.model else 0
                    by_uuid[model_id] = Version(
                        version_no,
                        request.dataset,
                        request.classifier,
                        request.run_id,
                        model_id,
                        size,
                        now,
                    )
                    added[by_uuid[model_id]] = request.model
            if added:
                self._store(
                    {v.model_version: model for v, model in added.items() if model}
                )
                self._listing.append_new(
                    self._table("model_versions", map(asdict, added))
                )
        return [by_uuid[model_id] for model_id in model_ids]

    def import_from(self, source: ModelRegistry) -> None:
        """Copy missing versions from another registry to continue its version sequence."""
        existing = {version.model_version for version in self.versions()}
        missing = [
            version
            for version in source.versions()
            if version.model_version not in existing
        ]
        if not missing:
            return
        writes = [
            partial(self._write, name, source._select(name, missing))
            for name in (*_ARTIFACTS, "model_categories")
            if folders.exists(self.spark, table_path(source.folder, name))
        ]
        run_concurrently(writes)
        self._listing.append_new(self._table("model_versions", map(asdict, missing)))

    def _pick(
        self, versions: list[Version], dataset: Dataset, version_no: int | None
    ) -> Version:
        for version in reversed(versions):
            if version.dataset == dataset.number and version_no in (
                None,
                version.model_version,
            ):
                return version
        requested = "version" if version_no is None else f"version {version_no}"
        raise ModelLoadError(
            f"{self.folder} has no {requested} for the {dataset.name} dataset"
        )

    def _store(self, models: dict[int, Model]) -> None:
        if not models:
            return
        writes = []
        for name, to_rows in zip(_ARTIFACTS, (_feature_rows, _node_rows)):
            rows = (
                {"model_version": version_no} | row
                for version_no, m in models.items()
                for row in to_rows(m)
            )
            writes.append(
                partial(self._write, name, self._table(name, rows).coalesce(1))
            )
        category_dfs = [
            df.selectExpr("*", f"{version_no}L AS model_version")
            for version_no, model in models.items()
            if (df := model.signature.category_table) is not None
        ]
        if category_dfs:
            writes.append(
                partial(self._write, "model_categories", union_all(category_dfs))
            )
        run_concurrently(writes)

    def _write(self, name: str, df: DataFrame) -> None:
        """Write partitions for uncommitted versions, overwriting any left by an interrupted job."""
        writer = df.write.partitionBy("model_version").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_path(self.folder, name)
        )

    def _category_table(self, version: Version) -> DataFrame | None:
        path = table_path(self.folder, "model_categories")
        if not folders.exists(
            self.spark, f"{path}/model_version={version.model_version}"
        ):
            return None
        return self._select("model_categories", [version]).drop("model_version")

    def _table(self, name: str, rows: Iterable[dict]) -> DataFrame:
        return local_table(self.spark, rows, SCHEMAS[name])

    def _select(self, name: str, versions: Sequence[Version]) -> DataFrame:
        in_list = ", ".join(str(version.model_version) for version in versions)
        return read_table(self.spark, self.folder, name).filter(
            f"model_version IN ({in_list})"
        )

    def _rows(self, name: str, versions: Sequence[Version]) -> dict[int, list[Row]]:
        by_version = {version.model_version: [] for version in versions}
        if not versions:
            return by_version
        try:
            df = self._select(name, versions)
        except AnalysisException as error:
            raise ModelLoadError(
                f"{self.folder} has no readable {name} table"
            ) from error
        for row in collect_bounded(df, MAX_NODES, f"rows of {name} to load at once"):
            by_version[row.model_version].append(row)
        for version_no, rows in by_version.items():
            if not rows:
                raise ModelLoadError(
                    f"{name} in {self.folder} holds nothing for version {version_no}"
                )
        return by_version


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def split_counts(features_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Compute each feature's split count and gain-based importance per model version."""
    join_keys = ["model_version", "feature_no"]
    split_stats_df = aggregate(
        nodes_df.filter("feature_no >= 0"),
        join_keys,
        "count(*) AS n_splits",
        "count(DISTINCT tree_no) AS n_trees",
        "sum(gain) AS gain",
    )
    version_window = "PARTITION BY model_version"
    return (
        features_df.select(*join_keys, "column_name")
        .join(split_stats_df, join_keys, "left")
        .fillna(0)
        .selectExpr(
            *("model_version", "column_name", "n_splits", "n_trees"),
            f"coalesce(try_divide(gain, sum(gain) OVER ({version_window})), 0D) AS importance",
            f"row_number() OVER ({version_window} ORDER BY n_splits DESC, feature_no) AS place",
        )
    )


def _feature_rows(model: Model) -> list[dict]:
    rows = []
    for feature_no, field in enumerate(model.dataset.feature_fields):
        fill_value = model.signature.fill_values.get(field.column)
        rows.append(
            {
                "feature_no": feature_no,
                "column_name": field.column,
                "field_name": field.name,
                "fill_value": math.nan if fill_value is None else fill_value,
                "categories": list(model.signature.categories.get(field.column, [])),
            }
        )
    return rows


def _node_rows(model: Model) -> list[dict]:
    return [
        {"tree_no": tree_no, "node_no": node_no} | dict(zip(_NODE_COLUMNS, node))
        for tree_no, tree in enumerate(model.trees)
        for node_no, node in enumerate(tree)
    ]


def _size_in_bytes(model: Model) -> int:
    """Return the uncompressed size of a model's numeric values and category strings."""
    n_values = sum(map(len, model.trees)) * len(_NODE_COLUMNS) + len(
        model.signature.fill_values
    )
    categories = [
        category
        for values in model.signature.categories.values()
        for category in values
    ]
    return 8 * n_values + sum(len(category.encode()) for category in categories)


def _build_signature(
    version: Version,
    rows: list[Row],
    load_categories: Callable[[Version], DataFrame | None],
) -> Signature:
    dataset = find_dataset(version.dataset)
    by_column = {
        row.column_name: row for row in sorted(rows, key=lambda row: row.feature_no)
    }
    if list(by_column) != dataset.features:
        raise ModelLoadError(
            f"version {version.model_version} has the features {list(by_column)},"
            f" not those of the {dataset.name} dataset"
        )
    fill_values = {
        column: by_column[column].fill_value for column in dataset.numeric_features
    }
    categories = {
        column: by_column[column].categories for column in dataset.text_features
    }
    return Signature(
        dataset,
        {
            column: None if math.isnan(value) else value
            for column, value in fill_values.items()
        },
        categories,
        None if all(categories.values()) else load_categories(version),
    )


def _build_trees(rows: list[Row]) -> tuple[Tree, ...]:
    nodes: dict[int, dict[int, Node]] = defaultdict(dict)
    for row in rows:
        nodes[row.tree_no][row.node_no] = Node(
            *(row[column] for column in _NODE_COLUMNS)
        )
    try:
        # Popping each node as it is visited also detects cycles.
        return tuple(build_tree(0, nodes[tree_no].pop) for tree_no in sorted(nodes))
    except KeyError as error:
        version_no = rows[0].model_version
        raise ModelLoadError(
            f"a tree of version {version_no} is broken at node {error}"
        ) from error
