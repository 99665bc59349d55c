"""Fleet-level analytics queries over samples and rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, avg, col, count, desc, isnotnull, isnull, minute

from rollkeep.functions.clock import DAY, bin_start, day_of, with_event_time
from rollkeep.functions.values import all_not_null, finite_or_null
from rollkeep.models.anomaly import anomaly_scores, compute_baselines
from rollkeep.models.clustering import cluster_profiles
from rollkeep.models.imputation import fit_imputer, holdout_error
from rollkeep.models.trend import depletion_forecast
from rollkeep.operators.alerts import alert_episodes
from rollkeep.operators.context import latest_reading, trailing_summary
from rollkeep.operators.downsample import bin_means, by_bin, select_gauge
from rollkeep.operators.fleet import (
    align_fields,
    daily_load,
    latest_tag,
    roll_up_by_tag,
    stitch_history,
)
from rollkeep.operators.ranking import exact_percentile, top_per_group
from rollkeep.operators.retention import cutoff, retain, split_at
from rollkeep.operators.schema import BY_HOST
from rollkeep.operators.thinning import thin
from rollkeep.queries.telemetry import (
    BY_INSTANCE,
    CPU_FIELDS,
    NOW,
    USER_TIME,
    write_job_report,
    is_error,
    job_folder,
    rename_user_time_stats,
    raw_user_time,
    read,
    read_rows_with_host,
    read_recent,
    recent_user_means,
    read_cpu_rollups,
)
from rollkeep.scratch import materialize, materialized


def _finite_cpu_means(cpu_df: DataFrame) -> list[Column]:
    return [avg(finite_or_null(cpu_df, field)).alias(field) for field in CPU_FIELDS]


def host_overview(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Return recent CPU, memory and disk means, with one row per host and bin."""
    return align_fields(
        {
            "cpu_user": (read_recent(spark, bucket_path, "win_cpu", now), USER_TIME),
            "mem_available": (
                read_recent(spark, bucket_path, "win_mem", now),
                "Available_Bytes",
            ),
            "disk_free_percent": (
                read_recent(spark, bucket_path, "win_disk", now),
                "Percent_Free_Space",
            ),
        }
    )


def site_daily_rollup(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Roll up recent user time by site and day, by site, and fleet-wide, using each host's latest site tag."""
    host_sites = latest_tag(read(spark, bucket_path, "win_mem"), "site")
    totals = roll_up_by_tag(
        recent_user_means(spark, bucket_path, now), host_sites, "site"
    )
    return rename_user_time_stats(totals).withColumnRenamed("series", "hosts")


def stitched_history(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Return the full daily user-time history, from stored rollups before the cutoff and raw samples after it."""
    rollups = read_cpu_rollups(spark, bucket_path, output)
    samples = read(spark, bucket_path, "win_cpu")
    means = stitch_history(rollups, samples, USER_TIME, cutoff(now))
    return rename_user_time_stats(
        daily_load(means, ("host", "origin")).select(
            "host", "day", "origin", "bins", "mean", "peak"
        )
    )


def busiest_hosts_daily(
    spark: SparkSession, bucket_path: str, top_n: int = 10
) -> DataFrame:
    """Return each day's top hosts by exact p95 of raw user time, which captures spikes that means hide."""
    user_time = raw_user_time(spark, bucket_path)
    p95 = exact_percentile(
        user_time.withColumn("time", bin_start(user_time, DAY)),
        ("host", "time"),
        percent=95,
    )
    top_hosts = top_per_group(p95, ["time"], [desc("value"), asc("host")], top_n)
    return top_hosts.select(
        day_of(top_hosts).alias("day"),
        "place",
        "host",
        col("value").alias("p95_user"),
        "samples",
    )


def disk_full_forecast(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Fit each volume's free-space trend to recent bin means, and forecast the days until it is full."""
    samples = retain(read(spark, bucket_path, "win_disk"), now).where(
        all_not_null(BY_INSTANCE)
    )
    free_space = bin_means(
        select_gauge(samples, "Free_Megabytes", BY_INSTANCE), BY_INSTANCE
    )
    forecast = depletion_forecast(free_space, BY_INSTANCE, now)
    return forecast.withColumnsRenamed(
        {"per_day": "mb_per_day", "level_now": "free_mb_now"}
    )


def cpu_anomaly_scores(
    spark: SparkSession,
    bucket_path: str,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Score recent user-time means against per-host baselines computed from rollups before the cutoff."""
    history, _ = split_at(read_cpu_rollups(spark, bucket_path, output), cutoff(now))
    scores = anomaly_scores(
        recent_user_means(spark, bucket_path, now),
        compute_baselines(select_gauge(history, USER_TIME)),
    )
    return scores.withColumnRenamed("value", "mean_user")


def error_event_context(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Count errors per host and timestamp, enriched with trailing 10-minute user time and last known free memory."""
    error_events = with_event_time(
        read_rows_with_host(spark, bucket_path, "win_eventlog")
        .where(is_error())
        .distinct()
    )
    error_counts = error_events.groupBy("host", "time").agg(count("*").alias("errors"))
    with_cpu = rename_user_time_stats(
        trailing_summary(error_counts, raw_user_time(spark, bucket_path))
    )
    with_memory = latest_reading(
        with_cpu,
        select_gauge(
            read_rows_with_host(spark, bucket_path, "win_mem"), "Available_Bytes"
        ),
    )
    column_mapping = {
        "samples": "cpu_samples",
        "reading_time": "mem_time",
        "value": "mem_available",
    }
    return with_memory.withColumnsRenamed(column_mapping)


def load_alert_episodes(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Detect per-host alerts in recent user-time means. An alert opens above 60% and stays open above 50%."""
    return rename_user_time_stats(
        alert_episodes(
            recent_user_means(spark, bucket_path, now), opens_above=60, holds_above=50
        )
    )


def host_load_clusters(
    spark: SparkSession, bucket_path: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster hosts by the means of their CPU fields, so that downsampling can be tuned per cluster."""
    cpu_df = read_rows_with_host(spark, bucket_path, "win_cpu")
    profiles = (
        cpu_df.groupBy("host")
        .agg(*_finite_cpu_means(cpu_df))
        .where(all_not_null(CPU_FIELDS))
    )
    clustered = cluster_profiles(profiles, BY_HOST, CPU_FIELDS, num_clusters)
    return clustered.select(
        "host", col(USER_TIME).alias("mean_user"), "cluster_id", "distance"
    )


def missing_field_imputation(
    spark: SparkSession, bucket_path: str, output: str | None = None
) -> DataFrame:
    """Impute privileged time for bins where it is missing, and for the holdout set used to evaluate the model.

    Bins that start at half past the hour are held out. The holdout error is logged and written to a report.
    """
    target_col = "Percent_Privileged_Time"
    samples = thin(read(spark, bucket_path, "win_cpu"))
    is_holdout = minute("time") == 30
    feature_cols = [name for name in CPU_FIELDS if name != target_col]
    with materialized(
        by_bin(samples).agg(*_finite_cpu_means(samples)).where(isnotnull(USER_TIME)),
        "bins",
    ) as bins:
        imputer = fit_imputer(
            bins.where(~is_holdout), target_col, feature_cols, bounds=(0, 100)
        )
        error_metrics = holdout_error(bins.where(is_holdout), target_col, imputer)
        write_job_report(
            job_folder(spark, output, "missing_field_imputation"),
            f"Held-out error of {target_col}",
            error_metrics,
        )
        bins_to_impute = bins.where(is_holdout | isnull(target_col))
        estimates = bins_to_impute.select(
            "host",
            "time",
            col(target_col).alias("actual"),
            imputer.estimate().alias("estimate"),
        )
        return materialize(estimates, "estimates")
