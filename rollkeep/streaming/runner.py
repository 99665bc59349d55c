"""File sources, configuration and query lifecycle for streaming jobs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollkeep.files import Location
from rollkeep.functions.values import columns
from rollkeep.scratch import scratch_path
from rollkeep.sinks.snapshot import has_snapshot, write_snapshot
from rollkeep.sources.bucket import Bucket
from rollkeep.streaming.backlog import Backlog, MergeTarget


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    bucket: Bucket, table: str, num_batches: int = 3, copy_to: str | None = None
) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches. Files added to its directory are also read.

    Batches consist of whole files, so a single-file table is first copied into smaller files. A resumed
    stream must see the same files, so pass a persistent ``copy_to`` path, which is written only once.
    """
    spark = bucket.spark
    table_df = bucket.read(table)
    source = bucket.location(table)
    if source.is_file():
        source = Location(spark, copy_to or scratch_path(spark, "replay"))
        if not has_snapshot(spark, source.path):
            write_snapshot(
                table_df,
                source.path,
                rows_per_file=math.ceil(table_df.count() / (2 * num_batches)),
            )
    num_files = len(
        spark.read.schema(table_df.schema).parquet(source.path).inputFiles()
    )
    stream_df = watch_folder(
        spark, source.path, table_df.schema, max(1, math.ceil(num_files / num_batches))
    )
    return stream_df.select(*columns(table_df.columns))


@dataclass(frozen=True)
class TableStreamingQuery:
    """Wraps a ``StreamingQuery`` that maintains a table, merging pending batches when it finishes or is stopped."""

    query: StreamingQuery
    backlog: Backlog

    def __getattr__(self, name: str):
        return getattr(self.query, name)

    def read(self) -> DataFrame:
        """Return the result for all input so far, including batches that are not yet merged."""
        return self.backlog.read()

    def awaitTermination(self) -> None:
        self.query.awaitTermination()
        self.backlog.merge()

    def stop(self) -> None:
        self.query.stop()
        self.backlog.merge()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and merge settings for a stream.

    If ``every`` is a trigger interval such as '15 minutes', the stream runs until stopped. Otherwise it
    processes the available data and exits. Restarting with the same checkpoint resumes where it left off.

    A table's batches are staged until merging them rewrites at most ``max_rewrite`` times their size in bytes,
    or ``max_waiting`` batches are pending. This bounds how far the table's files can lag behind the stream.
    """

    checkpoint: str
    every: str | None = None
    max_rewrite: float = 3.0
    max_waiting: int = 100

    def keep(
        self,
        stream_df: DataFrame,
        target: MergeTarget,
        reduce_batch: Callable[[DataFrame], DataFrame],
        mode: str = "append",
    ) -> TableStreamingQuery:
        """Start a query that applies ``reduce_batch`` to each micro-batch and merges the result into the target."""
        backlog_dir = Location(stream_df.sparkSession, self.checkpoint) / "backlog"
        backlog = Backlog(backlog_dir, target, self.max_rewrite, self.max_waiting)
        return TableStreamingQuery(
            self.start(
                stream_df,
                lambda batch_df, label: backlog.add(reduce_batch(batch_df), label),
                mode,
            ),
            backlog,
        )

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch(batch_df, label)`` for each micro-batch. Interrupted batches replay with the same label.

        Batch IDs reset with a new checkpoint, so labels are prefixed with a unique ID stored in the checkpoint.
        """
        prefix_file = Location(stream_df.sparkSession, self.checkpoint) / "label-prefix"
        if not prefix_file.exists():
            prefix_file.write_text(uuid.uuid4().hex)
        prefix = prefix_file.read_text()
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{prefix}-{batch_id}")
        ).start()
