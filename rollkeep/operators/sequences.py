"""Downsampling operators that depend on the order of readings within a series.

Each operator expects ``keys``, ``time`` and ``value`` columns, with one row per series and timestamp.
It sorts the readings within each bin, then links adjacent bins using one or two summary rows per
bin, so a hot series can be distributed across as many tasks as it has bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from rollkeep.functions.clock import (
    Duration,
    bin_start,
    parse_bin_width,
    interval,
    duration_micros,
    micros_between,
    integer_divide,
    with_event_time,
)
from rollkeep.functions.values import columns
from rollkeep.operators.downsample import WIDTH


def _with_bin_window(
    readings: DataFrame, keys: Sequence[str], width: Duration
) -> tuple[DataFrame, WindowSpec]:
    """Return the readings with a ``_bin`` column, and a time-ordered window per series and bin."""
    readings = with_event_time(readings)
    binned = readings.withColumn("_bin", bin_start(readings, parse_bin_width(width)))
    return binned, Window.partitionBy("_bin", *columns(keys)).orderBy("time")


def counter_increase(
    readings: DataFrame, keys: Sequence[str], width: Duration = WIDTH
) -> DataFrame:
    """Compute a cumulative counter's ``increase``, ``steps`` and ``resets`` per bin.

    A step is the delta between two consecutive readings of a series, assigned to the later reading's bin.
    A decrease is treated as a counter reset (reboot or wraparound), so its delta is measured from zero.
    """

    def counter_delta(previous: str, current: str) -> Column:
        return when(col(current) < col(previous), col(current)).otherwise(
            col(current) - col(previous)
        )

    binned, bin_window = _with_bin_window(readings, keys, width)
    bins = (
        binned.withColumn("previous", lag("value").over(bin_window))
        .groupBy(*columns(keys), col("_bin"))
        .agg(
            F.sum(counter_delta("previous", "value")).alias("increase"),
            count("previous").alias("steps"),
            count_if(col("value") < col("previous")).alias("resets"),
            min_by("value", "time").alias("opening"),
            max_by("value", "time").alias("closing"),
        )
        .withColumn(
            "carried",
            lag("closing").over(Window.partitionBy(*columns(keys)).orderBy("_bin")),
        )
    )
    return bins.select(
        *columns(keys),
        col("_bin").alias("time"),
        (
            zeroifnull("increase") + zeroifnull(counter_delta("carried", "opening"))
        ).alias("increase"),
        (col("steps") + isnotnull("carried").cast("int")).alias("steps"),
        (col("resets") + when(col("opening") < col("carried"), 1).otherwise(0)).alias(
            "resets"
        ),
    ).where(col("steps") > 0)


def time_weighted_mean(
    readings: DataFrame,
    keys: Sequence[str],
    width: Duration = WIDTH,
    max_hold: Duration = WIDTH,
) -> DataFrame:
    """Compute a gauge's time-weighted mean ``value`` per bin.

    Each reading is carried forward until the next one, across bin boundaries, for at most ``max_hold``.
    ``covered_micros`` is the duration within the bin that is covered by a reading.
    """
    width_micros = duration_micros(width)
    max_hold_micros = duration_micros(max_hold)
    binned, bin_window = _with_bin_window(readings, keys, width)
    offset = col("offset")
    value = col("value").cast("double")
    hold_micros = least(
        coalesce(lead(offset).over(bin_window), offset) - offset, lit(max_hold_micros)
    )
    # Only a bin's last reading can extend past the bin. Offsets are microseconds from the bin start.
    bins = (
        binned.withColumn("offset", micros_between(col("_bin"), col("time")))
        .withColumn("held", hold_micros)
        .groupBy(*columns(keys), "_bin")
        .agg(
            F.sum("held").alias("inner_micros"),
            F.sum(value * col("held")).alias("inner_area"),
            F.min("time").alias("first_time"),
            F.max(offset).alias("tail_start"),
            max_by(value, offset).alias("tail_value"),
        )
    )
    # Split the duration of each bin's last reading (its tail) across the bins it overlaps.
    next_reading_time = lead("first_time").over(
        Window.partitionBy(*columns(keys)).orderBy("_bin")
    )
    tail_end = least(
        col("tail_start") + max_hold_micros,
        micros_between(col("_bin"), next_reading_time),
    )
    tails = bins.withColumn("tail_end", tail_end)
    overlaps = tails.withColumn(
        "ahead",
        explode(sequence(lit(0), integer_divide(col("tail_end") - 1, width_micros))),
    )

    bins_ahead = col("ahead")
    is_source_bin = col("ahead") == 0
    tail_micros = least("tail_end", (bins_ahead + 1) * width_micros) - greatest(
        "tail_start", bins_ahead * width_micros
    )
    covered_micros = F.sum(
        tail_micros + when(is_source_bin, col("inner_micros")).otherwise(0)
    )
    weighted_sum = F.sum(
        tail_micros * col("tail_value")
        + when(is_source_bin, col("inner_area")).otherwise(0)
    )
    return overlaps.groupBy(
        *columns(keys), (col("_bin") + interval(width) * bins_ahead).alias("time")
    ).agg(
        covered_micros.alias("covered_micros"),
        (weighted_sum / covered_micros).alias("value"),
    )


def unchanged_runs(
    readings: DataFrame, keys: Sequence[str], chunk_width: Duration = WIDTH
) -> DataFrame:
    """Return one row per maximal run of consecutive readings with the same ``value``.

    Each row has the run's ``first_time``, ``last_time``, number of ``readings``, and ``next_time``, the
    start of the following run. ``chunk_width`` only controls partitioning and does not affect the result.
    """
    binned, chunk_window = _with_bin_window(readings, keys, chunk_width)
    value_changed = ~col("value").eqNullSafe(lag("value").over(chunk_window))
    partial_runs = (
        binned.withColumn("changed", value_changed)
        .withColumn("piece", count_if("changed").over(chunk_window))
        .groupBy(*columns(keys), "_bin", "piece", "value")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("readings"),
        )
        .withColumn(
            "next_time",
            lead("first_time").over(
                Window.partitionBy(*columns(keys), "_bin").orderBy("piece")
            ),
        )
    )
    # Only a chunk's first and last runs can cross its boundaries, so only they share a per-series window partition.
    is_first_in_chunk = col("piece") == 1
    partial_runs = partial_runs.withColumn(
        "_bin", when(~is_first_in_chunk & isnotnull("next_time"), col("_bin"))
    )
    merge_window = Window.partitionBy(*columns(keys), "_bin").orderBy("first_time")
    linked_runs = partial_runs.withColumns(
        {
            "continues": is_first_in_chunk
            & col("value").eqNullSafe(lag("value").over(merge_window)),
            "next_time": coalesce("next_time", lead("first_time").over(merge_window)),
        }
    )
    return (
        linked_runs.withColumn("run", count_if(~col("continues")).over(merge_window))
        .groupBy(*columns(keys), "_bin", "run", "value")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            max_by("next_time", "first_time").alias("next_time"),
            F.sum("readings").alias("readings"),
        )
        .drop("_bin", "run")
    )
