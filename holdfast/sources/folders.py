"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_TASK_NAMES = 5_000
# Normalize URIs: file listings return `file:///a`, whereas scans return `file:/a`.
_PLAIN_PATH = "replace({}, ':///', ':/')"
# A row's source file path, normalized to match `list_input_files`.
FILE_NAME = _PLAIN_PATH.format("_metadata.file_path")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `file_name` of every input file of `df`, including empty files with no rows.

    The paths are parallelized directly from Spark's file index, so they are neither transferred
    to Python nor embedded in the query plan.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    n_tasks = paths.size() // _TASK_NAMES + 1
    paths_rdd = spark._jsc.sc().parallelize(paths, n_tasks, encoder.clsTag())
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    )
    return paths_df.selectExpr(f"{_PLAIN_PATH.format('value')} AS file_name")


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file at or under `path` is a Parquet file."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    root = fs.makeQualified(hadoop_path).toString()
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        file = files.next().getPath().toString()
        if not any(hidden in file.removeprefix(root) for hidden in ("/_", "/.")):
            return file.endswith(".parquet")
    return False


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{hadoop_path.getParent()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


class TemporaryFolder:
    """A temporary directory created by this application. No other paths are ever deleted.

    It is deleted at the end of a `with` block, or otherwise on application exit.
    """

    @classmethod
    def create(cls, spark: SparkSession, parent: str) -> TemporaryFolder:
        """Create a uniquely named directory under `parent`."""
        return cls()._adopt(spark, f"{parent}/temporary-{uuid.uuid4().hex}")

    @classmethod
    def checkpoint(cls, rows: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
        """Checkpoint `rows` and return the checkpointed DataFrame with its directory."""
        checkpointed_df = rows.checkpoint()
        path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        return checkpointed_df, cls()._adopt(rows.sparkSession, path)

    def _adopt(self, spark: SparkSession, path: str) -> TemporaryFolder:
        self.path = path
        self._file_system, self._location = _resolve(spark, path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        return self

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
