"""Alerts with hysteresis: they open at one threshold and clear at a lower one to prevent flapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnotnull, lag, lead, when

from rollkeep.functions.clock import Duration, interval
from rollkeep.functions.values import columns
from rollkeep.operators.downsample import WIDTH
from rollkeep.operators.schema import BY_HOST

# Tolerance for threshold comparisons, so that floating-point error never triggers an alert.
_EPSILON = 1e-9


def alert_episodes(
    means: DataFrame,
    opens_above: float,
    holds_above: float,
    keys: Sequence[str] = BY_HOST,
    width: Duration = WIDTH,
) -> DataFrame:
    """Return one row per alert on a gauge's bin means, with ``opened_at``, ``closed_at``, ``peak`` and ``outcome``.

    An alert stays open while consecutive bins are above ``holds_above``. Its outcome is 'recovered' if the next bin
    has a mean, and 'silent' otherwise. Each window partition holds one row per bin, regardless of sample count.
    """
    if holds_above > opens_above:
        raise ValueError("an alert must clear at or below the limit that opens it")
    window = Window.partitionBy(*columns(keys)).orderBy("time")
    is_high = col("value") > holds_above + _EPSILON
    bin_end = col("time") + interval(width)
    continues_run = lag(when(is_high, bin_end)).over(window).eqNullSafe(col("time"))
    bins = means.withColumns(
        {
            "goes_on": continues_run,
            "followed": lead("time").over(window).eqNullSafe(bin_end),
        }
    )
    # A run of high bins yields at most one alert, from its first bin above the upper threshold to the end of the run.
    runs = bins.withColumn("run", count_if(~col("goes_on")).over(window)).where(is_high)
    alerts = runs.groupBy(*columns(keys), "run").agg(
        F.min(when(col("value") > opens_above + _EPSILON, col("time"))).alias(
            "opened_at"
        ),
        F.max(bin_end).alias("closed_at"),
        F.max("value").alias("peak"),
        when(bool_and("followed"), "recovered").otherwise("silent").alias("outcome"),
    )
    return alerts.where(isnotnull("opened_at")).drop("run")
