"""Point-in-time lookups of gauge values: a trailing-window summary and an as-of join.

``events`` has one row per series and timestamp. Neither operator joins events to samples. The two are unioned
and sorted within time bins, so the work is linear and a skewed series is distributed across its bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollkeep.functions.clock import Duration, bin_start, interval, with_event_time
from rollkeep.functions.values import columns
from rollkeep.operators.downsample import WIDTH, by_bin, readings
from rollkeep.operators.schema import BY_HOST
from rollkeep.session import union_all


def trailing_summary(
    events: DataFrame,
    values: DataFrame,
    keys: Sequence[str] = BY_HOST,
    span: Duration = WIDTH,
) -> DataFrame:
    """Add a gauge's ``samples``, ``mean`` and ``peak`` over the window ``(time - span, time]`` to each event.

    Bins are ``span`` wide, so each window covers the start of one bin and the end of the previous bin.
    """
    events = with_event_time(events)
    timestamp_stats = values.groupBy(*columns(keys), "time").agg(
        count("*").alias("samples"),
        F.sum(col("value").cast("double")).alias("total"),
        F.max("value").alias("peak"),
    )
    bin_offset = explode(lit([0, 1])).alias("back")
    bounds = events.select(
        *columns(keys), "time", struct("*").alias("moment"), bin_offset
    )
    combined = union_all(
        [
            timestamp_stats,
            bounds.withColumn("time", col("time") - interval(span) * col("back")),
        ]
    )
    bin_window = Window.partitionBy("_bin", *columns(keys))
    is_event = isnotnull("back")
    prefix_window = bin_window.orderBy("time", is_event)
    suffix_window = bin_window.orderBy(desc("time"), is_event.desc())
    partial_aggs = {
        name: when(col("back") == 0, agg_fn(name).over(prefix_window)).otherwise(
            agg_fn(name).over(suffix_window)
        )
        for name, agg_fn in (("samples", F.sum), ("total", F.sum), ("peak", F.max))
    }
    partial_stats = (
        combined.withColumn("_bin", bin_start(combined, span))
        .withColumns(partial_aggs)
        .where(is_event)
    )
    return partial_stats.groupBy(
        *(col("moment")[name].alias(name) for name in events.columns)
    ).agg(
        zeroifnull(F.sum("samples")).alias("samples"),
        (F.sum("total") / F.sum("samples")).alias("mean"),
        F.max("peak").alias("peak"),
    )


def latest_reading(
    events: DataFrame,
    values: DataFrame,
    keys: Sequence[str] = BY_HOST,
    chunk: Duration = "1h",
) -> DataFrame:
    """Add the ``reading_time`` and ``value`` of the gauge's latest reading at or before each event.

    The lookback is unbounded, and ties go to the greatest value. Both columns are null if there is no such
    reading. ``chunk`` only controls partition granularity.
    """
    events = with_event_time(events)
    lookups = events.select(*columns(keys), "time", struct("*").alias("moment"))
    samples = readings(values, keys).select(
        *columns(keys), "time", struct("time", "value").alias("reading")
    )
    # Carry the last reading from earlier chunks forward into each chunk that contains an event.
    event_markers = events.select(*columns(keys), "time", lit(True).alias("asked"))
    chunks = by_bin(union_all([samples, event_markers]), keys, chunk).agg(
        F.max("reading").alias("last"), F.max("asked").alias("asked")
    )
    prior_window = (
        Window.partitionBy(*columns(keys))
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        chunks.withColumn("reading", F.max("last").over(prior_window))
        .where("asked")
        .drop("last", "asked")
    )

    rows = union_all([samples, carryover, lookups])
    chunk_window = Window.partitionBy("_bin", *columns(keys)).orderBy("time")
    filled = rows.withColumn("_bin", bin_start(rows, chunk)).withColumn(
        "reading", F.max("reading").over(chunk_window)
    )
    reading_time = col("reading.time").alias("reading_time")
    return filled.where(isnotnull("moment")).select(
        "moment.*", reading_time, "reading.value"
    )
