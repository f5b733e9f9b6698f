"""Base class for streaming jobs: a Parquet file source and a checkpointed, restartable query."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources import folders
from holdfast.sources.tables import SCHEMAS
from holdfast.streaming.arrivals import MAX_DAYS

# Maximum micro-batch size per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 128 * 2**20


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables in its `output` directory."""

    source_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def start(
        self, source: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start streaming the files at `source`, resuming from this output's checkpoint.

        `every` is a trigger interval such as "1 minute". If omitted, the query stops after
        processing all available data. `max_files` caps micro-batches by file count, not bytes.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table])
        if max_files is None:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
        else:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if folders.is_file(self.spark, source):
            # The file source accepts a directory or a glob, but not the path of a single file.
            parent, name = posixpath.split(source)
            source = posixpath.join(parent, f"{{{name}}}")
        # Moved files keep their original modification time and must not be skipped as too old.
        stream_df = reader.option("maxFileAge", f"{MAX_DAYS}d").parquet(source)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.output}/checkpoints/{type(self).__name__}"
            )
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    def catch_up(self, source: str, max_files: int | None = None) -> Self:
        """Process all available data and block until the query terminates."""
        self.start(source, max_files=max_files).awaitTermination()
        return self

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark may replay the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far. Safe to call from any application, even mid-run."""
