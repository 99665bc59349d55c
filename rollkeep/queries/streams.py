"""Streaming jobs that replay a stored table in micro-batches until it is fully consumed.

If ``output`` is set, a job stores its table and checkpoint there and resumes from the checkpoint on restart.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull

from rollkeep.files import Location
from rollkeep.functions.clock import with_event_time
from rollkeep.operators.gaps import sessionize_activity
from rollkeep.operators.retention import retain
from rollkeep.plans.incremental import IncrementalArchive, IncrementalRollup
from rollkeep.queries.telemetry import BY_INSTANCE, NOW, select_cpu_peaks, job_folder
from rollkeep.sinks.ledger import Ledger
from rollkeep.sinks.outputs import ROLLUP_SPAN_DAYS
from rollkeep.sinks.point_store import PointStore, is_first_row_of_write
from rollkeep.sinks.table import Table
from rollkeep.sources.bucket import Bucket
from rollkeep.streaming.ingest import start_ingest_stream
from rollkeep.streaming.runner import StreamConfig, replay
from rollkeep.streaming.samples import (
    start_activity_stream,
    start_archive_stream,
    start_last_values_stream,
    start_means_stream,
    start_peaks_stream,
)


def _replay_table(job_dir: Location, bucket_path: str, table: str) -> DataFrame:
    return replay(
        Bucket(job_dir.spark, bucket_path), table, copy_to=(job_dir / "replay").path
    )


def _create_stream_run(job_dir: Location) -> StreamConfig:
    return StreamConfig((job_dir / "checkpoint").path)


def stream_thinned_archive(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Thin and archive a stream of memory samples, and return the archived rows."""
    job_dir = job_folder(spark, output, "stream_thinned_archive")
    archive = IncrementalArchive(spark, (job_dir / "archive").path)
    start_archive_stream(
        _replay_table(job_dir, bucket_path, "win_mem"),
        archive,
        _create_stream_run(job_dir),
    ).awaitTermination()
    return with_event_time(archive.table.read())


def stream_mean_rollup(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Upsert recent CPU rollups from a stream, updating bins as samples arrive, and return the target table."""
    job_dir = job_folder(spark, output, "stream_mean_rollup")
    rollup = IncrementalRollup.under(spark, job_dir.path, "win_cpu")
    start_means_stream(
        retain(_replay_table(job_dir, bucket_path, "win_cpu"), now),
        rollup,
        _create_stream_run(job_dir),
    ).awaitTermination()
    return rollup.target.read()


def stream_minute_peaks(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Compute CPU peaks per host and minute from a stream. Null hosts form one group."""
    job_dir = job_folder(spark, output, "stream_minute_peaks")
    table = Table(spark, (job_dir / "peaks").path)
    start_peaks_stream(
        _replay_table(job_dir, bucket_path, "win_cpu"),
        table,
        _create_stream_run(job_dir),
    ).awaitTermination()
    return select_cpu_peaks(table.read())


def stream_reporting_spells(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Sessionize each host's activity from a stream, starting a new session after a gap of over 10 minutes."""
    job_dir = job_folder(spark, output, "stream_reporting_spells")
    table = Table(spark, (job_dir / "activity").path, ROLLUP_SPAN_DAYS)
    start_activity_stream(
        _replay_table(job_dir, bucket_path, "win_cpu"),
        table,
        _create_stream_run(job_dir),
    ).awaitTermination()
    return sessionize_activity(table.read())


def stream_last_values(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Track the latest known value of each field per volume from a stream."""
    job_dir = job_folder(spark, output, "stream_last_values")
    table = Table(spark, (job_dir / "last_values").path, span_days=None)
    samples = _replay_table(job_dir, bucket_path, "win_disk").where(isnotnull("host"))
    start_last_values_stream(
        samples, table, _create_stream_run(job_dir), BY_INSTANCE
    ).awaitTermination()
    return table.read()


def stream_point_ingest(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Ingest the write log as a stream, and count the stored and quarantined writes and field values."""
    job_dir = job_folder(spark, output, "stream_point_ingest")
    store = PointStore(spark, (job_dir / "points").path)
    ledger = Ledger(spark, (job_dir / "ledger").path)
    start_ingest_stream(
        _replay_table(job_dir, bucket_path, "write_log"),
        store,
        ledger,
        _create_stream_run(job_dir),
    ).awaitTermination()
    return (
        store.records()
        .groupBy("bucket_name", "measurement", "outcome")
        .agg(
            count_if(is_first_row_of_write()).alias("writes"),
            count("position").alias("field_values"),
            F.max("received_at").alias("last_received"),
        )
    )
