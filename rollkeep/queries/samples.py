"""Queries for inspecting a bucket and thinning its samples."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollkeep.functions.clock import with_event_time
from rollkeep.operators.deadband import deadband
from rollkeep.operators.downsample import select_gauge, readings
from rollkeep.operators.ranking import sample_per_series
from rollkeep.operators.retention import retain
from rollkeep.operators.schema import BY_HOST
from rollkeep.operators.simplify import simplify
from rollkeep.operators.thinning import earliest_thinned, latest_times, thin
from rollkeep.plans.inspection import describe_columns, build_inventory
from rollkeep.queries.telemetry import (
    BY_INSTANCE,
    NOW,
    RAW_MEASUREMENTS,
    USER_TIME,
    read,
    read_rows_with_host,
)
from rollkeep.sources.bucket import Bucket, discover


def discover_measurements(spark: SparkSession, bucket_path: str) -> DataFrame:
    """List the user tables that a run processes, excluding previous outputs and the process tables."""
    return discover(Bucket(spark, bucket_path).catalog())


def bucket_inventory(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Return each user table's size and time range, to check data volume and missing data before a run."""
    return build_inventory(Bucket(spark, bucket_path))


def measurement_columns(spark: SparkSession, bucket_path: str) -> DataFrame:
    """List the columns of every raw measurement, flagging those that a run would average."""
    return describe_columns(
        spark, Bucket(spark, bucket_path).read_all(RAW_MEASUREMENTS)
    )


def capped_scan(
    spark: SparkSession, bucket_path: str, max_rows: int = 100_000
) -> DataFrame:
    """Return up to ``max_rows`` arbitrary raw CPU samples as a preview."""
    return with_event_time(read(spark, bucket_path, "win_cpu")).limit(max_rows)


def preview_earliest_rows(
    spark: SparkSession, bucket_path: str, num_rows: int = 7, now: datetime = NOW
) -> DataFrame:
    """Return the earliest CPU samples that a run would downsample."""
    return with_event_time(
        earliest_thinned(retain(read(spark, bucket_path, "win_cpu"), now), num_rows)
    )


def support_sample(
    spark: SparkSession, bucket_path: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a fixed-size random sample per host, so that high-volume hosts are not overrepresented."""
    sample = sample_per_series(
        read_rows_with_host(spark, bucket_path, "win_cpu"), BY_HOST, size, seed
    )
    return with_event_time(sample).withColumnRenamed("series_rows", "host_rows")


def latest_time_per_minute(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Return the latest CPU sample timestamp per host and minute. Null hosts form one group."""
    return with_event_time(latest_times(read(spark, bucket_path, "win_cpu")))


def last_sample_per_minute(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Return the latest full CPU rows per host and minute over all history, including ties and duplicates."""
    return with_event_time(thin(read(spark, bucket_path, "win_cpu")))


def deadband_thinning(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Keep a volume's free-space reading only when it has changed by 64 MB or an hour has passed."""
    free_space = select_gauge(
        read_rows_with_host(spark, bucket_path, "win_disk"),
        "Free_Megabytes",
        BY_INSTANCE,
    )
    thinned = deadband(
        readings(free_space, BY_INSTANCE), BY_INSTANCE, band=64, heartbeat="1h"
    )
    return thinned.withColumnRenamed("value", "Free_Megabytes")


def error_bounded_simplify(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Simplify the user-time series per CPU and day, with an error tolerance of five percentage points."""
    user_time = select_gauge(
        read_rows_with_host(spark, bucket_path, "win_cpu"), USER_TIME, BY_INSTANCE
    )
    return simplify(user_time, BY_INSTANCE, tolerance=5).withColumnRenamed(
        "value", USER_TIME
    )
