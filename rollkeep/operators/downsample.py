"""Downsampling into fixed-width bins. Bins are labelled by start time, and empty bins produce no row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from rollkeep.functions.clock import Duration, bin_start, parse_bin_width, event_time
from rollkeep.functions.values import (
    all_not_null,
    any_of,
    column,
    columns,
    finite_or_null,
    nan_to_null,
)
from rollkeep.operators.schema import BY_HOST, aggregated_fields
from rollkeep.operators.spreading import group_by_timestamp

# Default rollup bin width; jobs can override it.
WIDTH = "10min"

# Means are always doubles; min and max keep the field's type to avoid losing precision.
AGGREGATIONS: dict[str, Callable[[Column], Column]] = {
    "mean": lambda value: avg(value.cast("double")),
    "max": F.max,
    "min": F.min,
}
DROP_RULES = ("any", "all", "never")


def check_choice(option_name: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"unknown {option_name} {value!r}; choose from {', '.join(choices)}"
        )


def by_bin(
    rows: DataFrame, keys: Sequence[str] = BY_HOST, width: Duration = WIDTH
) -> GroupedData:
    """Group by series and bin, using the bin start as ``time``."""
    return rows.groupBy(
        *columns(keys), bin_start(rows, parse_bin_width(width)).alias("time")
    )


def drop_incomplete(
    bins: DataFrame, fields: Sequence[str], drop: str = "any"
) -> DataFrame:
    """Drop bins in which 'any' or 'all' of the fields are null; 'never' keeps every bin."""
    check_choice("drop rule", drop, DROP_RULES)
    if drop == "never":
        return bins
    return bins.where(
        all_not_null(fields)
        if drop == "any"
        else any_of(all_not_null([field]) for field in fields)
    )


def downsample(
    rows: DataFrame,
    keys: Sequence[str] = BY_HOST,
    width: Duration = WIDTH,
    agg: str = "mean",
    drop: str = "any",
    count_as: str | None = None,
) -> DataFrame:
    """Aggregate every numeric and boolean field per series and bin, preserving column names.

    Null and NaN are ignored, and booleans are averaged as 1 and 0. Other columns are dropped, so series
    that differ only in those columns are aggregated together. ``count_as`` names an optional row count column.
    """
    check_choice("aggregation", agg, list(AGGREGATIONS))
    fields = aggregated_fields(rows.schema, keys)
    if not fields:
        raise ValueError("there is no numeric field to downsample")
    count_exprs = [count("*").alias(count_as)] if count_as else []
    agg_exprs = [
        AGGREGATIONS[agg](nan_to_null(rows, field)).alias(field) for field in fields
    ]
    return drop_incomplete(
        by_bin(rows, keys, width).agg(*count_exprs, *agg_exprs), fields, drop
    )


def select_gauge(
    rows: DataFrame, field: str, keys: Sequence[str] = BY_HOST
) -> DataFrame:
    """Select one field as ``keys``, ``time`` (a timestamp) and ``value``, dropping null, NaN and infinite values."""
    time = event_time(rows).alias("time")
    value = column(field).alias("value")
    return rows.where(finite_or_null(rows, field).isNotNull()).select(
        *columns(keys), time, value
    )


def readings(gauge_df: DataFrame, keys: Sequence[str] = BY_HOST) -> DataFrame:
    """Deduplicate a gauge to the maximum ``value`` per series and time, so each series is strictly ordered by time."""
    return (
        group_by_timestamp(gauge_df, keys, WIDTH)
        .agg(F.max("value").alias("value"))
        .drop("_bin")
    )


def bin_means(
    gauge_df: DataFrame, keys: Sequence[str] = BY_HOST, width: Duration = WIDTH
) -> DataFrame:
    """Average a gauge per series and bin. The result is also a gauge."""
    return by_bin(gauge_df, keys, width).agg(avg("value").alias("value"))


def summarize(
    gauge_df: DataFrame, keys: Sequence[str] = BY_HOST, width: Duration = WIDTH
) -> DataFrame:
    """Compute a gauge's ``samples``, ``total``, ``mean``, ``min`` and ``max`` per series and bin."""
    return by_bin(gauge_df, keys, width).agg(
        count("*").alias("samples"),
        F.sum(col("value").cast("double")).alias("total"),
        avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def merge_summaries(grouped: GroupedData) -> DataFrame:
    """Merge summaries to a coarser grain, weighting the mean by sample count."""
    return grouped.agg(
        F.sum("samples").alias("samples"),
        F.sum("total").alias("total"),
        (F.sum("total") / F.sum("samples")).alias("mean"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
