"""Robust z-scores for new rollups, based on each series' history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, median, try_divide

from rollkeep.functions.values import columns
from rollkeep.operators.schema import BY_HOST

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed values.
MAD_TO_SIGMA = 1.4826


def compute_baselines(
    history: DataFrame, keys: Sequence[str] = BY_HOST, min_bins: int = 6
) -> DataFrame:
    """Compute the median (``baseline``) and MAD (``spread``) of each series with at least ``min_bins`` bins.

    ``history`` must be rollups (one value per bin), because an exact median holds all of a series' values in memory.
    """
    with_baseline = history.withColumn(
        "baseline", median("value").over(Window.partitionBy(*columns(keys)))
    )
    baselines = with_baseline.groupBy(*columns(keys)).agg(
        first("baseline").alias("baseline"),
        median(F.abs(col("value") - col("baseline"))).alias("spread"),
        count("*").alias("bins"),
    )
    return baselines.where(col("bins") >= min_bins).drop("bins")


def anomaly_scores(
    means: DataFrame, baselines: DataFrame, keys: Sequence[str] = BY_HOST
) -> DataFrame:
    """Add each mean's robust z-score against its baseline as ``score``; null if the spread is zero or missing."""
    score = try_divide(col("value") - col("baseline"), MAD_TO_SIGMA * col("spread"))
    return means.join(baselines, list(keys), "left").withColumn("score", score)
