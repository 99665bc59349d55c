"""Gap filling, gap detection and sessionization for time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from rollkeep.functions.clock import (
    Duration,
    parse_bin_width,
    parse_duration,
    event_time,
    interval,
    integer_divide,
)
from rollkeep.functions.values import all_not_null, columns
from rollkeep.operators.downsample import WIDTH, by_bin, downsample
from rollkeep.operators.schema import BY_HOST, aggregated_fields


def _series_bin_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a series' bins. It holds at most one row per bin, regardless of sample count."""
    return Window.partitionBy(*columns(keys)).orderBy("time")


def fill_gaps(
    means: DataFrame,
    keys: Sequence[str] = BY_HOST,
    width: Duration = WIDTH,
    max_gap: Duration = "60min",
) -> DataFrame:
    """Linearly interpolate between bins that start at most ``max_gap`` apart, flagging new bins as ``filled``."""
    window = _series_bin_window(keys)
    bins_to_next = integer_divide(
        lead("time").over(window) - col("time"), interval(width)
    )
    segments = means.withColumns(
        {
            "steps": when(
                bins_to_next <= parse_duration(max_gap) // parse_bin_width(width),
                bins_to_next,
            ).otherwise(1),
            "rise": lead("value").over(window) - col("value"),
        }
    )
    step, value = col("step"), col("value")
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("steps") - 1))
    ).select(
        *columns(keys),
        (col("time") + interval(width) * step).alias("time"),
        when(step > 0, value + col("rise") * step / col("steps"))
        .otherwise(value)
        .alias("value"),
        (step > 0).alias("filled"),
    )


def rollup_gaps(
    samples: DataFrame, keys: Sequence[str] = BY_HOST, width: Duration = WIDTH
) -> DataFrame:
    """Find the gaps between a series' complete bins and count the empty and incomplete bins in each."""
    window = _series_bin_window(keys)
    bins = downsample(samples, keys, width, drop="never").select(
        *columns(keys),
        "time",
        all_not_null(aggregated_fields(samples.schema, keys)).alias("complete"),
    )
    complete_bins = bins.withColumn("position", row_number().over(window)).where(
        "complete"
    )
    gaps = complete_bins.select(
        *columns(keys),
        (col("time") + interval(width)).alias("gap_start"),
        lead("time").over(window).alias("gap_end"),
        (lead("position").over(window) - col("position") - 1)
        .cast("bigint")
        .alias("incomplete_bins"),
    ).where(col("gap_end") > col("gap_start"))
    empty_bins = integer_divide(
        col("gap_end") - col("gap_start"), interval(width)
    ) - col("incomplete_bins")
    return gaps.select(
        *columns(keys),
        "gap_start",
        "gap_end",
        empty_bins.alias("empty_bins"),
        "incomplete_bins",
    )


def activity(
    rows: DataFrame, keys: Sequence[str] = BY_HOST, max_pause: Duration = WIDTH
) -> DataFrame:
    """Return the first time, last time and sample count per series and bin.

    Bins are ``max_pause`` wide, so no bin can contain a longer gap.
    """
    time = event_time(rows)
    return by_bin(rows.where(all_not_null(keys)), keys, max_pause).agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        count("*").alias("samples"),
    )


def merge_activity(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("samples").alias("samples"),
    )


def sessionize_activity(
    active_bins: DataFrame, keys: Sequence[str] = BY_HOST, max_pause: Duration = WIDTH
) -> DataFrame:
    """Merge ``activity`` bins into sessions in which consecutive samples are at most ``max_pause`` apart."""
    window = _series_bin_window(keys)
    is_new_session = col("first_time") - lag("last_time").over(window) > interval(
        max_pause
    )
    sessionized = active_bins.withColumn("paused", is_new_session).withColumn(
        "spell", count_if("paused").over(window)
    )
    return merge_activity(sessionized.groupBy(*columns(keys), "spell")).drop("spell")
