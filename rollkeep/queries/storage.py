"""Storage maintenance jobs: backups, purges, compaction, validation and exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rollkeep.files import Location
from rollkeep.functions.clock import day_of, epoch_nanos, with_event_time
from rollkeep.functions.line_format import format_series_key
from rollkeep.operators.downsample import by_bin
from rollkeep.operators.retention import DEFAULT_RETENTION, cutoff, is_since
from rollkeep.operators.schema import BY_HOST
from rollkeep.operators.thinning import GRAIN
from rollkeep.plans.incremental import IncrementalArchive
from rollkeep.plans.inspection import compare_layouts
from rollkeep.plans.maintenance import (
    backfill,
    compact_measurement,
    purge_expired,
    validate_measurement,
)
from rollkeep.plans.measurement_run import back_up, get_target_table
from rollkeep.plans.policy import Policy
from rollkeep.queries.telemetry import (
    BY_INSTANCE,
    CPU_FIELDS,
    CPU_ROLLUPS,
    HOST_MEASUREMENTS,
    NOW,
    empty_outputs,
    write_job_report,
    job_folder,
    outputs_with_history,
    read,
    read_recent,
)
from rollkeep.scratch import materialize, scratch_path
from rollkeep.sinks.export import to_points, count_out_of_range_values, write_lines
from rollkeep.sinks.table import Table
from rollkeep.sources.bucket import Bucket


def _export_points(points: DataFrame, output_dir: Location) -> DataFrame:
    """Materialize points to avoid recomputation, export them, and return the materialized copy."""
    materialized_points = materialize(points, "points")
    write_lines(materialized_points, output_dir.path)
    return with_event_time(materialized_points)


def backup_incremental(
    spark: SparkSession,
    bucket_path: str,
    second_load_from: datetime = datetime(2024, 1, 16, 9, 7, 15),
    output: str | None = None,
) -> DataFrame:
    """Archive the CPU samples in two incremental loads, and summarize the archive per host and day."""
    archive = IncrementalArchive(
        spark, job_folder(spark, output, "backup_incremental").path
    )
    cpu_df = read(spark, bucket_path, "win_cpu")
    for snapshot in (cpu_df.where(~is_since(cpu_df, second_load_from)), cpu_df):
        archive.catch_up(snapshot)
    archived = with_event_time(archive.table.read())
    minute_stats = by_bin(archived, width=GRAIN).agg(
        count("*").alias("rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return minute_stats.groupBy("host", day_of(minute_stats).alias("day")).agg(
        F.sum("rows").alias("backup_rows"),
        count("*").alias("minutes"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def backup_compression_study(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Compare backup sizes across compression codecs and sort orders, to help choose the archive layout."""
    return compare_layouts(
        spark, Bucket(spark, bucket_path).read_all(HOST_MEASUREMENTS)
    )


def rollup_backfill(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Backfill missing CPU rollups before the retention cutoff from the backup, and return the backfilled rows."""
    outputs = outputs_with_history(spark, bucket_path)
    _, backup = back_up(read(spark, bucket_path, "win_cpu"), "win_cpu", outputs)
    return backfill(
        backup.read(), get_target_table("win_cpu", outputs), until=cutoff(now)
    )


def retention_purge(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    retention: str = DEFAULT_RETENTION,
) -> DataFrame:
    """Purge expired rows from a stored copy of the memory samples, and return the remaining rows."""
    path = scratch_path(spark, "win_mem")
    Table(spark, path).create(read(spark, bucket_path, "win_mem"))
    purge_expired(Table.open(spark, path), now, retention, overwrite=True)
    return with_event_time(Table.open(spark, path).read())


def measurement_compaction(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Write and return the deduplicated CPU samples, flagging points that have conflicting values."""
    path = job_folder(spark, output, "measurement_compaction").path
    return with_event_time(
        compact_measurement(
            read(spark, bucket_path, "win_cpu"), path, BY_INSTANCE
        ).read()
    )


def measurement_validation(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Split the CPU samples into clean and quarantine tables, and return the quarantined rows."""
    job_dir = job_folder(spark, output, "measurement_validation")
    valid_ranges = dict.fromkeys(CPU_FIELDS, (0, 100))
    paths = (job_dir / "clean").path, (job_dir / "quarantine").path
    _, quarantine = validate_measurement(
        read(spark, bucket_path, "win_cpu"), *paths, now, valid_ranges
    )
    return with_event_time(quarantine.read())


def rollup_point_export(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Export the recent CPU rollups as line protocol, and return each line with its series key and timestamp.

    If a field has both +Inf and -Inf in a bin, its mean is undefined and the bin is dropped as incomplete.
    """
    rollups = Policy().rollups(read(spark, bucket_path, "win_cpu"), now).dropna()
    return _export_points(
        to_points(rollups, CPU_ROLLUPS),
        job_folder(spark, output, "rollup_point_export"),
    ).select(
        "host",
        epoch_nanos(col("time")).try_cast("bigint").alias("time_ns"),
        format_series_key(CPU_ROLLUPS, BY_HOST).alias("series"),
        "line",
    )


def text_point_export(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Export the thinned, recent log entries as line protocol, with their text escaped."""
    points = to_points(
        read_recent(spark, bucket_path, "win_eventlog", now),
        Policy().target_name("win_eventlog"),
    )
    return _export_points(points, job_folder(spark, output, "text_point_export"))


def backup_replay_points(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Back up the network counters, and restore them from the backup as points with their tags and types.

    Values outside the unsigned integer range remain in the backup but can't be restored. Their count is reported.
    """
    job_dir = job_folder(spark, output, "backup_replay_points")
    _, backup = back_up(
        read(spark, bucket_path, "win_net"), "win_net", empty_outputs(spark)
    )
    points = to_points(backup.read(), "win_net", tags=("host", "interface"))
    write_lines(points, job_dir.path)
    write_job_report(
        job_dir,
        "Values out of the unsigned range, not restored",
        count_out_of_range_values(backup.read()),
    )
    return with_event_time(points).drop("interface")
