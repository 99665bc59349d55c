"""Views that combine measurements, sites, or stored rollups and raw samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    struct,
    when,
)

from rollkeep.functions.clock import Duration, day_of
from rollkeep.functions.values import all_not_null, column, columns
from rollkeep.operators.downsample import WIDTH, bin_means, downsample, select_gauge
from rollkeep.operators.retention import split_at
from rollkeep.operators.schema import BY_HOST
from rollkeep.operators.thinning import thin
from rollkeep.session import union_all


def align_fields(
    sources: Mapping[str, tuple[DataFrame, str]],
    keys: Sequence[str] = BY_HOST,
    width: Duration = WIDTH,
) -> DataFrame:
    """Align field means from several measurements on common time bins, with null for missing values.

    ``sources`` maps each output column to a DataFrame and field name. The inputs are unioned and
    aggregated once to avoid a chain of outer joins.
    """
    projections = [
        df.select(*columns(keys), "time", column(field).alias(name))
        for name, (df, field) in sources.items()
    ]
    return downsample(union_all(projections), keys, width, drop="all")


def latest_tag(df: DataFrame, tag: str, keys: Sequence[str] = BY_HOST) -> DataFrame:
    """Return the latest non-null tag value per series, breaking ties by the greatest value."""
    last_seen = (
        df.where(all_not_null([*keys, tag]))
        .groupBy(*columns([*keys, tag]))
        .agg(F.max("time").alias("time"))
    )
    return last_seen.groupBy(*columns(keys)).agg(
        F.max(struct("time", column(tag)))[tag].alias(tag)
    )


def daily_load(means: DataFrame, keys: Sequence[str] = BY_HOST) -> DataFrame:
    """Compute the number of ``bins`` and their ``mean`` and ``peak`` value per series and ``day``."""
    return means.groupBy(*columns(keys), day_of(means).alias("day")).agg(
        count("*").alias("bins"),
        avg("value").alias("mean"),
        F.max("value").alias("peak"),
    )


def roll_up_by_tag(
    means: DataFrame, tag_lookup: DataFrame, tag: str, keys: Sequence[str] = BY_HOST
) -> DataFrame:
    """Summarize bin means per tag value and day, per tag value, and overall.

    ``grain`` is '<tag>_day', '<tag>' or 'fleet'. ``tag_lookup`` maps each series to its tag value.
    Untagged series form a separate group.
    """
    daily_df = daily_load(means, keys).join(tag_lookup, list(keys), "left")
    grain = (
        when(grouping(column(tag)) == 1, "fleet")
        .when(grouping("day") == 1, tag)
        .otherwise(f"{tag}_day")
    )
    totals = daily_df.rollup(column(tag), "day").agg(
        grain.alias("grain"),
        count_distinct(*columns(keys)).alias("series"),
        F.sum("bins").alias("bins"),
        (F.sum(col("mean") * col("bins")) / F.sum("bins")).alias("mean"),
        F.max("peak").alias("peak"),
    )
    return totals.select("grain", column(tag), "day", "series", "bins", "mean", "peak")


def stitch_history(
    stored: DataFrame,
    raw: DataFrame,
    field: str,
    split_time: datetime,
    keys: Sequence[str] = BY_HOST,
    width: Duration = WIDTH,
) -> DataFrame:
    """Return a field's bin means with their ``origin``: 'stored' before ``split_time`` and 'raw' at or after it."""
    history, _ = split_at(stored, split_time)
    _, recent = split_at(raw, split_time)
    from_rollups = select_gauge(history, field, keys).withColumn(
        "origin", lit("stored")
    )
    from_samples = bin_means(
        select_gauge(thin(recent, keys), field, keys), keys, width
    ).withColumn("origin", lit("raw"))
    return from_rollups.unionByName(from_samples)
