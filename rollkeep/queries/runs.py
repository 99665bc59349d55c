"""End-to-end pipeline runs, from raw samples to backups and upserted rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollkeep.files import Location
from rollkeep.functions.clock import with_event_time
from rollkeep.operators.retention import is_after, retain
from rollkeep.plans.bucket_run import (
    back_up_bucket,
    outcome_table,
    report_table,
    run_bucket,
)
from rollkeep.plans.measurement_run import (
    Outcome,
    back_up,
    run_measurement,
    get_target_table,
    build_target_rows,
)
from rollkeep.plans.policy import Policy
from rollkeep.plans.remote_sync import sync_bucket
from rollkeep.queries.telemetry import NOW, empty_outputs, outputs_with_history, read
from rollkeep.scratch import scratch_path
from rollkeep.session import summary_frame, union_all
from rollkeep.sinks.outputs import Outputs
from rollkeep.sources.bucket import Bucket
from rollkeep.sources.folder_store import FolderStore

# An as-of time that puts the retention cutoff in the middle of a bin.
MID_BIN_NOW = NOW + timedelta(minutes=5)


def _read_stored_means(outputs: Outputs, outcomes: Sequence[Outcome]) -> DataFrame:
    """Union the target tables that a run wrote means to, unpivoted to one row per field."""
    if failures := {
        outcome.measurement: outcome.error for outcome in outcomes if outcome.unfinished
    }:
        raise RuntimeError(f"the rollups would be incomplete: {failures}")
    schema = "target string, host string, time timestamp_ntz, field string, mean double"
    dfs = [summary_frame(outputs.spark, [], schema)]
    for outcome in outcomes:
        if outcome.status == "written":
            target_name = Policy().target_name(outcome.measurement)
            means = with_event_time(outputs.target(target_name).read()).unpivot(
                ["host", "time"], None, "field", "mean"
            )
            dfs.append(means.withColumn("target", lit(target_name)))
    return union_all(dfs)


def _run_and_read_target(
    df: DataFrame, measurement: str, outputs: Outputs, now: datetime, policy: Policy
) -> DataFrame:
    run_measurement(df, measurement, outputs, now, policy)
    target = get_target_table(measurement, outputs, policy)
    return with_event_time(
        target.read() if target.exists() else build_target_rows(df.limit(0), policy)
    )


def bucket_run(spark: SparkSession, bucket_path: str, now: datetime = NOW) -> DataFrame:
    """Process the whole bucket, upserting into its existing rollups, and return one status row per measurement."""
    outputs = outputs_with_history(spark, bucket_path)
    return outcome_table(spark, run_bucket(Bucket(spark, bucket_path), outputs, now))


def bucket_run_rollups(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Downsample every numeric measurement into empty target tables, and return the stored means."""
    outputs = empty_outputs(spark)
    policy = Policy(backup=False, passthrough=False)
    return _read_stored_means(
        outputs, run_bucket(Bucket(spark, bucket_path), outputs, now, policy)
    )


def bucket_run_full_history(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Downsample the full history of every measurement, including the process table, without backups."""
    outputs = empty_outputs(spark)
    policy = Policy(horizon=None, backup=False, passthrough=False)
    return _read_stored_means(
        outputs,
        run_bucket(Bucket(spark, bucket_path), outputs, now, policy, exclude=None),
    )


def bucket_backup_report(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Back up every measurement's thinned samples, and return a report of each backup's size and columns."""
    return report_table(
        spark, back_up_bucket(Bucket(spark, bucket_path), empty_outputs(spark))
    )


def remote_bucket_sync(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Sync the bucket via a store client, reading time ranges and writing points. Return each measurement's status."""
    export, inbox = (
        Location(spark, path).qualified()
        for path in (bucket_path, scratch_path(spark, "inbox"))
    )
    store = FolderStore(export.path, inbox.path)
    return outcome_table(spark, sync_bucket(store, empty_outputs(spark), now))


def cpu_archive_and_downsample(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Back up the CPU counters, upsert recent means into the existing rollups, and return the full table."""
    outputs = outputs_with_history(spark, bucket_path)
    return _run_and_read_target(
        read(spark, bucket_path, "win_cpu"), "win_cpu", outputs, now, Policy()
    )


def extract_and_archive(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Back up all thinned disk samples with a report, and return the recent samples from the backup."""
    _, backup = back_up(
        read(spark, bucket_path, "win_disk"), "win_disk", empty_outputs(spark)
    )
    return with_event_time(retain(backup.read(), now))


def scheduled_reruns(
    spark: SparkSession, bucket_path: str, now: datetime = MID_BIN_NOW
) -> DataFrame:
    """Return the CPU rollups after two runs two days apart. Bins that expire between the runs are preserved."""
    cpu_df = read(spark, bucket_path, "win_cpu")
    outputs = empty_outputs(spark)
    policy = Policy(backup=False)
    first_run_time = now - timedelta(days=2)
    run_measurement(
        cpu_df.where(~is_after(cpu_df, first_run_time)),
        "win_cpu",
        outputs,
        first_run_time,
        policy,
    )
    return _run_and_read_target(cpu_df, "win_cpu", outputs, now, policy)


def passthrough_write(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Write and return one service state sample per host and timestamp, as there are no numeric fields to average."""
    services_df = read(spark, bucket_path, "win_services")
    return _run_and_read_target(
        services_df, "win_services", empty_outputs(spark), now, Policy(backup=False)
    )


def max_downsample(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Downsample the network counters by maximum without precision loss, and return the target table."""
    network_df = read(spark, bucket_path, "win_net")
    return _run_and_read_target(
        network_df,
        "win_net",
        empty_outputs(spark),
        now,
        Policy(agg="max", backup=False),
    )


def rollup_field_merge(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """The processor rollups after merging in incomplete bins too; a missing mean erases nothing."""
    outputs = outputs_with_history(spark, bucket_path)
    policy = Policy(drop="all", backup=False)
    return _run_and_read_target(
        read(spark, bucket_path, "win_cpu"), "win_cpu", outputs, now, policy
    )


def edge_safe_upsert(
    spark: SparkSession, bucket_path: str, now: datetime = MID_BIN_NOW
) -> DataFrame:
    """Upsert and return the CPU rollups, skipping the bin that spans the cutoff to preserve its full-bin means."""
    outputs = outputs_with_history(spark, bucket_path)
    policy = Policy(whole_bins=True, backup=False)
    return _run_and_read_target(
        read(spark, bucket_path, "win_cpu"), "win_cpu", outputs, now, policy
    )
