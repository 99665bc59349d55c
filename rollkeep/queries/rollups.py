"""Downsampling queries for each measurement type: gauges, counters, states and logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
)

from rollkeep.functions.values import all_not_null, nan_to_null
from rollkeep.operators.downsample import by_bin, downsample, select_gauge, readings
from rollkeep.operators.gaps import fill_gaps
from rollkeep.operators.ranking import top_per_group
from rollkeep.operators.retention import retain
from rollkeep.operators.schema import BY_HOST
from rollkeep.operators.sequences import (
    counter_increase,
    time_weighted_mean,
    unchanged_runs,
)
from rollkeep.operators.shapes import adaptive_bins, chart_extremes
from rollkeep.operators.sketches import daily_percentiles
from rollkeep.operators.thinning import thin
from rollkeep.plans.maintenance import write_tiers
from rollkeep.plans.policy import Policy
from rollkeep.queries.telemetry import (
    BY_INSTANCE,
    NOW,
    USER_TIME,
    select_cpu_peaks,
    empty_outputs,
    is_error,
    rename_user_time_stats,
    raw_user_time,
    read,
    read_rows_with_host,
    recent_user_means,
)
from rollkeep.session import union_all


def raw_mean_downsample(spark: SparkSession, bucket_path: str) -> DataFrame:
    """The bin means of all raw processor samples, with their number; incomplete bins stay."""
    return downsample(
        read_rows_with_host(spark, bucket_path, "win_cpu"),
        drop="never",
        count_as="samples",
    )


def cpu_minute_peaks(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Return each CPU field's maximum per host and minute, ordered by time. Null hosts form one group."""
    peaks = downsample(
        read(spark, bucket_path, "win_cpu"), width="1min", agg="max", drop="never"
    )
    return select_cpu_peaks(peaks).orderBy("time", "host")


def mixed_type_downsample(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Roll up the memory counters, averaging integer, float and boolean fields and dropping string fields."""
    return Policy().rollups(read(spark, bucket_path, "win_mem"), now)


def series_downsample(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Roll up disk samples per volume, so a host's volumes are neither dropped by thinning nor averaged together."""
    return Policy(keys=BY_INSTANCE).rollups(read(spark, bucket_path, "win_disk"), now)


def hostless_downsample(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Compute hourly probe rollups per site and URL, keeping incomplete bins so that outages remain visible."""
    return Policy(keys=("site", "url"), width="1h", drop="all").rollups(
        read(spark, bucket_path, "site_probe"), now
    )


def process_downsample(
    spark: SparkSession, bucket_path: str, programs: int = 3, now: datetime = NOW
) -> DataFrame:
    """Return the top programs per host and bin, ranked by peak CPU usage in recent raw samples."""
    samples = retain(read(spark, bucket_path, "win_process"), now).where(
        all_not_null(BY_INSTANCE)
    )
    cpu_percent = nan_to_null(samples, "Percent_Processor_Time")
    usage = by_bin(samples, BY_INSTANCE).agg(
        F.max(cpu_percent).alias("peak_cpu"),
        avg(cpu_percent).alias("mean_cpu"),
        count_distinct("pid").alias("pids"),
        F.max("Working_Set").alias("peak_working_set"),
    )
    sort_order = [desc("peak_cpu"), asc("instance")]
    top_programs = top_per_group(
        usage.where(isnotnull("peak_cpu")), ["host", "time"], sort_order, programs
    )
    return top_programs.select(
        "host",
        "time",
        "place",
        "instance",
        "peak_cpu",
        "mean_cpu",
        "pids",
        "peak_working_set",
    )


def event_count_downsample(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Deduplicate recent log entries, and count entries, errors, warnings and distinct providers per host and bin."""
    entries = retain(
        read_rows_with_host(spark, bucket_path, "win_eventlog"), now
    ).distinct()
    return by_bin(entries).agg(
        count("*").alias("entries"),
        count_if(is_error()).alias("errors"),
        count_if(col("severity").rlike(r"(?i)\A *warning *\z")).alias("warnings"),
        count_distinct("provider").alias("providers"),
    )


def tiered_rollups(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Write 10-minute, hourly and daily rollups of all thinned user-time samples, and return their union."""
    tiers = write_tiers(
        select_gauge(thin(read(spark, bucket_path, "win_cpu")), USER_TIME),
        "win_cpu",
        empty_outputs(spark),
    )
    combined = union_all(
        table.read().select(lit(tier).alias("tier"), "*")
        for tier, table in tiers.items()
    )
    return rename_user_time_stats(combined.drop("total"))


def time_weighted_downsample(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Compute the time-weighted mean of available memory per bin, to avoid bias from irregular sampling."""
    available_memory = readings(
        select_gauge(
            read_rows_with_host(spark, bucket_path, "win_mem"), "Available_Bytes"
        )
    )
    return time_weighted_mean(
        available_memory, BY_HOST, max_hold="10min"
    ).withColumnRenamed("value", "Available_Bytes")


def counter_increase_downsample(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Compute the exact bytes received per interface and bin, handling counter resets and wraparound."""
    series_keys = ("host", "interface")
    counter_readings = readings(
        select_gauge(
            read_rows_with_host(spark, bucket_path, "win_net"),
            "bytes_recv",
            series_keys,
        ),
        series_keys,
    )
    return counter_increase(counter_readings, series_keys).select(
        *series_keys,
        "time",
        col("increase").cast("decimal(38,0)").alias("bytes_received"),
        col("steps").alias("readings"),
        "resets",
    )


def state_change_compaction(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Run-length encode each service's state, returning one row per run of unchanged values."""
    series_keys = ("host", "service_name")
    states = select_gauge(
        read(spark, bucket_path, "win_services").where(all_not_null(series_keys)),
        "state",
        series_keys,
    )
    runs = unchanged_runs(readings(states, series_keys), series_keys)
    return runs.select(
        *series_keys,
        "first_time",
        col("value").alias("state"),
        "last_time",
        "next_time",
        "readings",
    )


def gap_filled_rollup(
    spark: SparkSession, bucket_path: str, now: datetime = NOW
) -> DataFrame:
    """Interpolate gaps of up to an hour in recent user-time means for charting. Longer outages are not filled."""
    return fill_gaps(
        recent_user_means(spark, bucket_path, now), max_gap="60min"
    ).withColumnRenamed("value", USER_TIME)


def chart_extremes_downsample(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Return the first, last, minimum and maximum user time per CPU and bin, to preserve spikes in charts."""
    user_time = select_gauge(
        read_rows_with_host(spark, bucket_path, "win_cpu"), USER_TIME, BY_INSTANCE
    )
    extremes = chart_extremes(readings(user_time, BY_INSTANCE), BY_INSTANCE)
    return extremes.withColumnsRenamed(
        {f"{stat}_value": f"{stat}_user" for stat in ("first", "last", "min", "max")}
    )


def adaptive_width_downsample(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Downsample user time into the widest bins (one day down to one minute) with a spread within 20 percentage points."""
    return rename_user_time_stats(
        adaptive_bins(raw_user_time(spark, bucket_path), max_spread=20)
    )


def approx_percentile_rollup(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Compute approximate daily user-time percentiles per host, to capture the distribution that a mean hides."""
    return daily_percentiles(
        raw_user_time(spark, bucket_path), {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )
