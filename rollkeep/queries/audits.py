"""Audit queries for the data a run would lose, drop or change, and the cost of including excluded tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollkeep.operators.audit import (
    audit_row_outcomes,
    incomplete_bins,
    lost_series,
    planned_changes,
    thinning_bias,
)
from rollkeep.operators.gaps import rollup_gaps
from rollkeep.operators.identity import name_conflicts, sampling_cadence
from rollkeep.operators.quality import profile_fields
from rollkeep.operators.retention import cutoff
from rollkeep.operators.schema import numeric_fields
from rollkeep.operators.sketches import find_heavy_hitters, series_cardinality
from rollkeep.plans.policy import Policy
from rollkeep.queries.telemetry import (
    HOST_MEASUREMENTS,
    NOW,
    RAW_MEASUREMENTS,
    USER_TIME,
    read,
    read_recent,
    read_cpu_rollups,
)
from rollkeep.session import union_all
from rollkeep.sources.bucket import Bucket


def _union_by_measurement(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        report.select(lit(name).alias("measurement"), "*")
        for name, report in reports.items()
    )


def run_row_accounting(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Count raw rows per measurement and day by outcome: missing host, removed by thinning, expired or retained."""
    tables = Bucket(spark, bucket_path).read_all(HOST_MEASUREMENTS)
    timestamps_df = _union_by_measurement(
        {name: df.select("host", "time") for name, df in tables.items()}
    )
    return audit_row_outcomes(
        timestamps_df, now, within=["measurement"]
    ).withColumnRenamed("keyless_rows", "hostless_rows")


def field_profile(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Profile every numeric field to find unpopulated or sparse fields that would cause rollup bins to be dropped."""
    tables = Bucket(spark, bucket_path).read_all(RAW_MEASUREMENTS)
    return _union_by_measurement(
        {
            name: profile_fields(df)
            for name, df in tables.items()
            if numeric_fields(df.schema)
        }
    )


def rollup_dry_run(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Report the CPU rollups a run would insert, update or leave unchanged, without writing."""
    new_df = Policy().rollups(read(spark, bucket_path, "win_cpu"), now)
    return planned_changes(
        read_cpu_rollups(spark, bucket_path, output), new_df, history_before=cutoff(now)
    )


def dropped_bin_causes(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Return the memory bins that a run drops as incomplete, along with their missing fields."""
    return incomplete_bins(read_recent(spark, bucket_path, "win_mem", now))


def rollup_gap_report(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Report gaps in each host's CPU rollups, split into missing data and dropped bins."""
    return rollup_gaps(read_recent(spark, bucket_path, "win_cpu", now))


def thinning_lost_series(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Count the minutes each volume loses to thinning because another volume on its host has a later timestamp."""
    lost_df = lost_series(read(spark, bucket_path, "win_disk"), tags=["instance"])
    return lost_df.withColumnsRenamed(
        {"grains_reported": "minutes_reported", "grains_lost": "minutes_lost"}
    )


def thinning_error(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Report the bias that thinning introduces in each host's user-time means, and the peaks it removes."""
    return thinning_bias(read(spark, bucket_path, "win_cpu"), USER_TIME)


def host_name_conflicts(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Find host names that would merge cloned machines' means, or split one machine's across spelling variants."""
    return name_conflicts(
        read(spark, bucket_path, "win_cpu"), "host", tags=["instance"]
    )


def host_sampling_cadence(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Report each host's CPU sampling interval, which indicates how much thinning at a given grain would remove."""
    return sampling_cadence(read(spark, bucket_path, "win_cpu"), tags=["instance"])


def approx_series_cardinality(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Estimate the series cardinality of the process table, per day and overall."""
    return series_cardinality(
        read(spark, bucket_path, "win_process"), tags=("host", "instance", "pid")
    )


def approx_heavy_processes(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Find programs that account for at least 1% of the process table, as candidates for exclusion."""
    return find_heavy_hitters(
        read(spark, bucket_path, "win_process"), "instance", share=0.01
    )
