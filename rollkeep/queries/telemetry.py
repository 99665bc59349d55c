"""Shared constants and helpers for the built-in jobs that read the telemetry bucket."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rollkeep.files import Location
from rollkeep.operators.downsample import bin_means, select_gauge
from rollkeep.plans.bucket_run import adopt_rollups
from rollkeep.plans.policy import Policy
from rollkeep.scratch import scratch_path
from rollkeep.sinks.outputs import Outputs
from rollkeep.sources.bucket import Bucket

log = logging.getLogger(__name__)

BUCKET_NAME = "Windows"
# Default as-of time for jobs.
NOW = datetime(2024, 1, 31)

HOST_MEASUREMENTS = (
    "win_cpu",
    "win_disk",
    "win_eventlog",
    "win_mem",
    "win_net",
    "win_pagefile",
    "win_process",
    "win_services",
)
RAW_MEASUREMENTS = ("site_probe", *HOST_MEASUREMENTS)
CPU_ROLLUPS = "win_cpu_mean_downsampled"
BY_INSTANCE = ("host", "instance")

# Maps CPU fields to the peak column names that dashboards depend on, including the "priviliged" misspelling.
CPU_PEAK_NAMES = {
    "Percent_User_Time": "max_user_time",
    "Percent_Privileged_Time": "max_priviliged_time",
    "Percent_DPC_Time": "max_dpc_time",
    "Percent_Interrupt_Time": "max_interrupt_time",
}
CPU_FIELDS = tuple(CPU_PEAK_NAMES)
USER_TIME = "Percent_User_Time"


def read(spark: SparkSession, bucket_path: str, table: str) -> DataFrame:
    return Bucket(spark, bucket_path).read(table)


def read_rows_with_host(spark: SparkSession, bucket_path: str, table: str) -> DataFrame:
    """Read a measurement's raw rows that have a non-null host."""
    return read(spark, bucket_path, table).where("host IS NOT NULL")


def read_recent(
    spark: SparkSession, bucket_path: str, table: str, now: datetime
) -> DataFrame:
    """Read a measurement's thinned rows within the retention window."""
    return Policy().recent_samples(read(spark, bucket_path, table), now)


def read_cpu_rollups(
    spark: SparkSession, bucket_path: str, output: str | None
) -> DataFrame:
    """Read the CPU rollups from ``output`` if they exist there, otherwise from the source bucket."""
    target = (
        Outputs.under(spark, BUCKET_NAME, output).target(CPU_ROLLUPS)
        if output
        else None
    )
    return (
        target.read()
        if target and target.exists()
        else read(spark, bucket_path, CPU_ROLLUPS)
    )


def is_error() -> Column:
    """Return a predicate matching severity 'error' or 'critical', ignoring case and surrounding spaces."""
    return col("severity").rlike(r"(?i)\A *(error|critical) *\z")


def raw_user_time(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Return all finite user-time samples with a non-null host, as a gauge."""
    return select_gauge(read_rows_with_host(spark, bucket_path, "win_cpu"), USER_TIME)


def recent_user_means(
    spark: SparkSession, bucket_path: str, now: datetime
) -> DataFrame:
    """Return the per-bin means of the thinned, recent, finite user-time samples, as a gauge."""
    return bin_means(
        select_gauge(read_recent(spark, bucket_path, "win_cpu", now), USER_TIME)
    )


def rename_user_time_stats(stats: DataFrame) -> DataFrame:
    """Add a ``_user`` suffix to the mean, min, max and peak columns."""
    return stats.withColumnsRenamed(
        {name: f"{name}_user" for name in ("mean", "min", "max", "peak")}
    )


def select_cpu_peaks(peaks: DataFrame) -> DataFrame:
    return peaks.select("time", "host", *CPU_FIELDS).withColumnsRenamed(CPU_PEAK_NAMES)


def job_folder(spark: SparkSession, output: str | None, job_name: str) -> Location:
    """Return the job's directory under ``output``, or a new scratch directory if ``output`` is not set."""
    return (
        Location(spark, output) / job_name
        if output
        else Location(spark, scratch_path(spark, job_name))
    )


def write_job_report(
    job_dir: Location, title: str, metrics: Mapping[str, object]
) -> None:
    """Log a job's metrics, and write them to a Markdown report in its directory."""
    log.info("%s: %s", title, metrics)
    items = "".join(f"- {name}: {value}\n" for name, value in metrics.items())
    (job_dir / "_report.md").write_text(f"# {title}\n\n{items}")


def empty_outputs(spark: SparkSession) -> Outputs:
    return Outputs.under(spark, BUCKET_NAME, scratch_path(spark, "outputs"))


def outputs_with_history(spark: SparkSession, bucket_path: str) -> Outputs:
    """Create outputs whose target tables are seeded with copies of the bucket's existing rollups."""
    outputs = empty_outputs(spark)
    adopt_rollups(Bucket(spark, bucket_path), outputs)
    return outputs
