"""Mergeable sums and counts that allow a thinned mean to be updated as more samples arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, try_divide

from rollkeep.functions.clock import Duration, bin_start
from rollkeep.functions.values import all_not_null, column, columns, nan_to_null
from rollkeep.operators.downsample import by_bin
from rollkeep.operators.schema import aggregated_fields

_SAMPLES = "_samples"
_SUM = "_sum_"
_COUNT = "_count_"


def aggregate_totals_by_timestamp(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sample count, and each field's sum and value count, per series and timestamp."""
    agg_exprs = [count("*").alias(_SAMPLES)]
    for field in aggregated_fields(rows.schema, keys):
        value = nan_to_null(rows, field).cast("double")
        agg_exprs += [
            F.sum(value).alias(_SUM + field),
            count(value).alias(_COUNT + field),
        ]
    return (
        rows.where(all_not_null(keys)).groupBy(*columns(keys), "time").agg(*agg_exprs)
    )


def get_summed_fields(totals: DataFrame) -> list[str]:
    return [name.removeprefix(_SUM) for name in totals.columns if name.startswith(_SUM)]


def _get_aggregate_columns(totals: DataFrame) -> list[str]:
    return [
        name for name in totals.columns if name.startswith((_SAMPLES, _SUM, _COUNT))
    ]


def latest_totals(totals: DataFrame, keys: Sequence[str], grain: Duration) -> DataFrame:
    """Return the latest totals per series and grain. Ties are already summed, so one aggregation is enough."""
    latest_exprs = [
        max_by(column(name), "time").alias(name)
        for name in _get_aggregate_columns(totals)
    ]
    grouped = totals.groupBy(*columns(keys), bin_start(totals, grain).alias("_grain"))
    return grouped.agg(F.max("time").alias("time"), *latest_exprs).drop("_grain")


def merge_totals(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], grain: Duration
) -> DataFrame:
    """Merge two sets of latest totals, keeping the latest timestamp per series and grain and summing ties."""
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    grain_window = Window.partitionBy("_grain", *columns(keys))
    with_latest = combined.withColumn("_grain", bin_start(combined, grain)).withColumn(
        "_latest", F.max("time").over(grain_window)
    )
    grouped = with_latest.where(col("time") == col("_latest")).groupBy(
        *columns(keys), "_grain", "time"
    )
    return grouped.agg(
        *(F.sum(column(name)).alias(name) for name in _get_aggregate_columns(combined))
    ).drop("_grain")


def compute_affected_bin_means(
    totals: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    width: Duration,
    count_as: str | None = None,
) -> DataFrame:
    """The means of those bins in which ``touched_by`` has a row, incomplete bins included."""
    counts = [F.sum(_SAMPLES).alias(count_as)] if count_as else []
    means = [
        try_divide(F.sum(column(_SUM + field)), F.sum(column(_COUNT + field))).alias(
            field
        )
        for field in get_summed_fields(totals)
    ]
    update_markers = updates.select(*columns(keys), "time", lit(True).alias("_touched"))
    combined = totals.unionByName(update_markers, allowMissingColumns=True)
    bins = by_bin(combined, keys, width).agg(
        *counts, *means, bool_or("_touched").alias("_touched")
    )
    return bins.where("_touched").drop("_touched")
