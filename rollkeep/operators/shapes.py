"""Shape-preserving downsampling for gauges that a fixed-width mean would smooth out."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from rollkeep.functions.clock import Duration, bin_start, parse_bin_width
from rollkeep.functions.values import columns
from rollkeep.operators.downsample import WIDTH, by_bin, merge_summaries, summarize
from rollkeep.operators.schema import BY_HOST


def chart_extremes(
    readings: DataFrame, keys: Sequence[str] = BY_HOST, width: Duration = WIDTH
) -> DataFrame:
    """Return the time and value of each bin's first, last, minimum and maximum reading.

    A line through these four points renders the same pixels as one through all readings (M4 aggregation,
    Jugel et al., 2014). Ties for the minimum or maximum resolve to the earliest reading.
    """
    min_reading = F.min(struct("value", "time"))
    max_reading = F.min(struct(-col("value"), "time", "value"))
    return by_bin(readings, keys, width).agg(
        F.min("time").alias("first_time"),
        min_by("value", "time").alias("first_value"),
        F.max("time").alias("last_time"),
        max_by("value", "time").alias("last_value"),
        min_reading["time"].alias("min_time"),
        min_reading["value"].alias("min_value"),
        max_reading["time"].alias("max_time"),
        max_reading["value"].alias("max_value"),
    )


def adaptive_bins(
    samples: DataFrame,
    max_spread: float,
    keys: Sequence[str] = BY_HOST,
    widths_minutes: Sequence[int] = (1440, 360, 60, 10, 1),
) -> DataFrame:
    """Summarize a gauge using the widest bins whose value range is at most ``max_spread``.

    Each width must divide the previous one, and the narrowest bins are never split. Samples are first
    aggregated to the narrowest width, so a window partition never has more rows than there are minutes in a day.
    """
    if any(wide % narrow for wide, narrow in pairwise(widths_minutes)):
        raise ValueError(
            f"each width must divide the one before it: {list(widths_minutes)}"
        )
    *splittable_widths, min_width = widths_minutes
    bins = summarize(samples, keys, timedelta(minutes=min_width))
    partition_cols = columns(keys)
    for minutes in splittable_widths:
        start_col = f"_start_{minutes}"
        bins = bins.withColumn(
            start_col, bin_start(bins, parse_bin_width(timedelta(minutes=minutes)))
        )
        # Partitioning by the wider bins as well lets every window reuse the widest bin's shuffle.
        partition_cols.append(col(start_col))
        bin_window = Window.partitionBy(*partition_cols)
        spread = F.max("max").over(bin_window) - F.min("min").over(bin_window)
        candidate_bin = struct(
            col(start_col).alias("time"), lit(minutes).alias("width")
        )
        bins = bins.withColumn(
            f"_steady_{minutes}", when(spread <= max_spread, candidate_bin)
        )
    fallback_bin = struct("time", lit(min_width).alias("width"))
    selected_bin = coalesce(
        *(f"_steady_{minutes}" for minutes in splittable_widths), fallback_bin
    )
    shuffle_cols = partition_cols[: len(keys) + 1]
    merged = merge_summaries(
        bins.groupBy(
            *shuffle_cols,
            selected_bin["time"].alias("time"),
            selected_bin["width"].alias("width_minutes"),
        )
    )
    return merged.select(
        *columns(keys), "time", "width_minutes", "samples", "mean", "min", "max"
    )
