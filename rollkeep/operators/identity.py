"""Profiling of key collisions and sampling intervals, to help choose series keys and a rollup grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, max_by, struct, trim

from rollkeep.functions.clock import (
    Duration,
    duration_micros,
    micros_between,
    with_event_time,
)
from rollkeep.functions.values import all_not_null, column, columns
from rollkeep.operators.downsample import WIDTH, by_bin
from rollkeep.operators.schema import BY_HOST


def name_conflicts(
    df: DataFrame, key: str, tags: Sequence[str], shared_threshold: float = 0.05
) -> DataFrame:
    """Check each value of ``key`` for signs that several machines share it or that it has aliases.

    A point (series and time) is contested if it has conflicting rows. Corrections cause occasional conflicts,
    so a name is flagged as ``shared`` only when the contested fraction reaches ``shared_threshold``.
    ``spellings`` counts the names that match it ignoring case and surrounding spaces, including itself.
    """
    versions = (
        df.where(all_not_null([key]))
        .distinct()
        .groupBy(*columns([key, *tags]), "time")
        .count()
    )
    key_stats = versions.groupBy(column(key)).agg(
        count("*").alias("points"),
        count_if(col("count") > 1).alias("contested_points"),
        F.max("count").alias("most_versions"),
    )
    return key_stats.withColumns(
        {
            "shared": col("contested_points") >= shared_threshold * col("points"),
            "spellings": count("*").over(Window.partitionBy(lower(trim(column(key))))),
        }
    )


def sampling_cadence(
    df: DataFrame,
    tags: Sequence[str],
    keys: Sequence[str] = BY_HOST,
    width: Duration = WIDTH,
) -> DataFrame:
    """Return each key's most common sampling interval (``interval_seconds``) and the share of bins that match it.

    Each bin in which a series has multiple timestamps contributes its mean interval, rounded to whole
    seconds, so inactive periods are ignored. Ties are resolved in favor of the shorter interval.
    """
    series_keys = [*keys, *tags]
    timestamps = (
        with_event_time(df)
        .where(all_not_null(keys))
        .select(*columns(series_keys), "time")
        .distinct()
    )
    bins = by_bin(timestamps, series_keys, width).agg(
        micros_between(F.min("time"), F.max("time")).alias("span"),
        (count("*") - 1).alias("pauses"),
    )
    seconds = (
        F.round(col("span") / (col("pauses") * duration_micros("1s")))
        .cast("int")
        .alias("interval_seconds")
    )
    interval_counts = (
        bins.where(col("pauses") > 0).groupBy(*columns(keys), seconds).count()
    )
    return interval_counts.groupBy(*columns(keys)).agg(
        max_by("interval_seconds", struct("count", -col("interval_seconds"))).alias(
            "interval_seconds"
        ),
        F.sum("count").alias("bins"),
        (F.max("count") / F.sum("count")).alias("steady_share"),
    )
