"""Fit linear trends and forecast when a declining series reaches zero."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from rollkeep.functions.clock import (
    DAY,
    Duration,
    interval,
    duration_micros,
    micros_between,
    timestamp,
)
from rollkeep.functions.values import columns


def depletion_forecast(
    means: DataFrame,
    keys: Sequence[str],
    now: datetime,
    min_span: Duration = DAY,
    min_decline: float = 0.001,
) -> DataFrame:
    """Fit a least-squares line to each series' bin means, returning ``per_day``, ``level_now`` and ``days_left``.

    Series whose bins span less than ``min_span`` are excluded. ``days_left`` is null unless the
    trend declines by more than ``min_decline`` per day.
    """
    days_from_now = micros_between(timestamp(now), col("time")) / duration_micros(DAY)
    trends = (
        means.withColumn("days", days_from_now)
        .groupBy(*columns(keys))
        .agg(
            count("*").alias("bins"),
            regr_slope("value", "days").alias("per_day"),
            regr_intercept("value", "days").alias("level_now"),
            (F.max("time") - F.min("time")).alias("span"),
        )
    )
    days_left = when(
        col("per_day") < -min_decline, greatest("level_now", lit(0.0)) / -col("per_day")
    )
    return (
        trends.where(col("span") >= interval(min_span))
        .drop("span")
        .withColumn("days_left", days_left)
    )
