"""Jobs that process the line-protocol write log. Redelivered writes are deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollkeep.operators.points import (
    arrival_delays,
    pivot_points,
    discover_columns,
    merge_writes,
)
from rollkeep.operators.thinning import thin
from rollkeep.plans.incremental import IncrementalRollup, split_into_batches
from rollkeep.plans.ingest import downsample_log, ingest
from rollkeep.plans.policy import Policy
from rollkeep.queries.telemetry import NOW, job_folder, read
from rollkeep.scratch import materialize, materialized
from rollkeep.sinks.point_store import PointStore
from rollkeep.sinks.snapshot import write_snapshot
from rollkeep.sources.write_log import read_points, tag, tag_pairs


def point_ingest(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Load the log into a table per bucket and measurement, and return one typed row per stored field."""
    job_dir = job_folder(spark, output, "point_ingest")
    store = PointStore(spark, (job_dir / "points").path)
    for batch_df, batch_label in split_into_batches(
        read(spark, bucket_path, "write_log"), job_dir / "loads"
    ):
        ingest(batch_df, store, batch_label)
    return (
        store.points().drop("received_at", "position").withColumn("tags", tag_pairs())
    )


def point_merge_wide(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Build the wide 'cpu' table by merging partial writes, with last-write-wins semantics per field."""
    points = read_points(read(spark, bucket_path, "write_log"), "cpu")
    merged = merge_writes(
        points, tags=("host", "cpu"), fields=("usage_user", "usage_system")
    )
    return write_snapshot(
        merged, job_folder(spark, output, "point_merge_wide").path
    ).read()


def point_schema_discovery(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Infer each measurement's schema from its writes, and report writes with conflicting types."""
    return discover_columns(read_points(read(spark, bucket_path, "write_log")))


def nanosecond_thinning(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Thin the writes at nanosecond precision, so that points 1 ns apart are not treated as ties."""
    points = read_points(read(spark, bucket_path, "write_log")).withColumnRenamed(
        "time_ns", "time"
    )
    timestamps = points.select(
        "write_id", "bucket_name", "measurement", tag("host").alias("host"), "time"
    )
    with materialized(timestamps, "stamps") as parsed:
        thinned = thin(parsed, keys=("bucket_name", "measurement", "host"))
        return materialize(thinned.withColumnRenamed("time", "time_ns"), "kept-writes")


def multi_bucket_downsample(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Compute recent means for every bucket, measurement and field in the write log in a single job."""
    job_dir = job_folder(spark, output, "multi_bucket_downsample")
    return downsample_log(read(spark, bucket_path, "write_log"), job_dir.path, now)


def late_arrival_report(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Report point arrival delays, to help size a run's lookback window."""
    return arrival_delays(read_points(read(spark, bucket_path, "write_log")))


def late_points_incremental_rollup(
    spark: SparkSession,
    bucket_path: str,
    loads_from: Sequence[datetime] = (datetime(2024, 1, 8), datetime(2024, 1, 20)),
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the 'cpu' user-time means in arrival order, over three loads by default."""
    policy = Policy(keys=("bucket_name", "host"))
    job_dir = job_folder(spark, output, "late_points_incremental_rollup")
    rollup = IncrementalRollup.under(
        spark, job_dir.path, "cpu", policy, count_as="samples"
    )

    def extract_user_time(writes: DataFrame) -> DataFrame:
        points = pivot_points(
            read_points(writes, "cpu"), tags=["host"], fields=["usage_user"]
        )
        return points.select(*policy.keys, col("time_ns").alias("time"), "usage_user")

    rollup.catch_up(
        read(spark, bucket_path, "write_log"), extract_user_time, loads_from
    )
    return rollup.target.read()
