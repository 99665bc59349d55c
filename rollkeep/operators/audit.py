"""Audit a run's data loss and planned changes: rows removed by thinning, dropped bins and overwritten rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    count_if,
    isnan,
    isnull,
    lit,
    max_by,
    when,
)

from rollkeep.functions.clock import Duration, day_of, with_event_time
from rollkeep.functions.values import (
    all_not_null,
    column,
    columns,
    finite_or_null,
    quote_identifier,
)
from rollkeep.operators.downsample import WIDTH, by_bin, downsample
from rollkeep.operators.retention import DEFAULT_RETENTION, is_retained, is_since
from rollkeep.operators.schema import BY_HOST, aggregated_fields
from rollkeep.operators.spreading import group_by_timestamp
from rollkeep.operators.thinning import GRAIN, latest_times, mark_kept


def audit_row_outcomes(
    df: DataFrame,
    now: datetime,
    within: Sequence[str] = (),
    keys: Sequence[str] = BY_HOST,
    grain: Duration = GRAIN,
    retention: Duration = DEFAULT_RETENTION,
) -> DataFrame:
    """Count raw rows per day by outcome: dropped for a null key, superseded during thinning, expired or retained.

    ``within`` lists extra grouping columns for both thinning and counting, such as the measurement name.
    """
    series_keys = [*within, *keys]
    counts = group_by_timestamp(
        df.where(all_not_null(["time"])), series_keys, grain
    ).agg(F.count("*").alias("rows"))
    grains = counts.groupBy(*columns(series_keys), "_bin").agg(
        F.sum("rows").alias("all_rows"),
        max_by("rows", "time").alias("latest_rows"),
        F.max("time").alias("time"),
    )
    has_keys = all_not_null(keys)
    retained = is_retained(grains, now, retention)
    all_rows = col("all_rows")
    latest_rows = col("latest_rows")
    outcomes = {
        "keyless_rows": (~has_keys, all_rows),
        "superseded_rows": (has_keys, all_rows - latest_rows),
        "expired_rows": (has_keys & ~retained, latest_rows),
        "retained_rows": (has_keys & retained, latest_rows),
    }
    return grains.groupBy(*columns(within), day_of(grains).alias("day")).agg(
        F.sum(all_rows).alias("raw_rows"),
        *(
            F.sum(when(condition, count).otherwise(0)).alias(name)
            for name, (condition, count) in outcomes.items()
        ),
    )


def lost_series(
    df: DataFrame,
    tags: Sequence[str],
    keys: Sequence[str] = BY_HOST,
    grain: Duration = GRAIN,
) -> DataFrame:
    """For each series (``keys`` plus ``tags``), count the grains superseded by a later row with the same ``keys``."""
    series_keys = [*keys, *tags]
    reported = mark_kept(
        latest_times(df.where(all_not_null(keys)), series_keys, grain), keys, grain
    )
    return reported.groupBy(*columns(series_keys)).agg(
        F.count("*").alias("grains_reported"),
        count_if(~col("kept")).alias("grains_lost"),
        (~bool_or("kept")).alias("never_archived"),
    )


def thinning_bias(
    df: DataFrame,
    field: str,
    keys: Sequence[str] = BY_HOST,
    grain: Duration = GRAIN,
    width: Duration = WIDTH,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Measure, per series, the error that thinning adds to a field's bin means, and its peak before and after."""
    values = df.where(all_not_null(keys)).select(
        *columns(keys), "time", finite_or_null(df, field).alias("value")
    )
    kept_value = when(col("kept"), col("value"))
    bins = by_bin(mark_kept(values, keys, grain), keys, width).agg(
        F.abs(avg("value") - avg(kept_value)).alias("error"),
        F.max("value").alias("raw_peak"),
        F.max(kept_value).alias("thinned_peak"),
    )
    error = when(col("error") < tolerance, 0.0).otherwise(col("error"))
    series_stats = bins.groupBy(*columns(keys)).agg(
        F.count(error).alias("bins"),
        avg(error).alias("mean_abs_error"),
        F.max(error).alias("max_abs_error"),
        F.max("raw_peak").alias("raw_peak"),
        F.max("thinned_peak").alias("thinned_peak"),
    )
    return series_stats.where(col("bins") > 0)


def incomplete_bins(
    samples: DataFrame, keys: Sequence[str] = BY_HOST, width: Duration = WIDTH
) -> DataFrame:
    """Return the bins dropped as incomplete, with their missing fields and the number of rows lost."""
    bins = downsample(samples, keys, width, drop="never", count_as="lost_rows")
    fields = aggregated_fields(samples.schema, keys)
    missing = array_compact(
        array(*(when(isnull(column(field)), field) for field in fields))
    )
    return bins.where(~all_not_null(fields)).select(
        *columns(keys), "time", missing.alias("missing_fields"), "lost_rows"
    )


def planned_changes(
    stored: DataFrame,
    new: DataFrame,
    history_before: datetime,
    keys: Sequence[str] = BY_HOST,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Preview an upsert of complete ``new`` rollups, returning each key's action and number of changed fields.

    ``action`` is 'insert', 'update' or 'same' for keys in ``new``. A key found only in ``stored`` is 'history'
    if it precedes ``history_before``, and otherwise an 'orphan' with no current source samples.
    """
    join_keys = [*keys, "time"]
    stored = with_event_time(stored)
    changed_count = lit(0)
    for field in aggregated_fields(new.schema, keys):
        old_val = (
            col(f"stored.{quote_identifier(field)}")
            if field in stored.columns
            else lit(None)
        )
        new_val = col(f"new.{quote_identifier(field)}")
        differs = (
            old_val.isNull()
            | isnan(old_val)
            | ((old_val != new_val) & (F.abs(old_val - new_val) > tolerance))
        )
        changed_count += differs.cast("int")
    joined = (
        stored.withColumn("_stored", lit(True))
        .alias("stored")
        .join(new.withColumn("_new", lit(True)).alias("new"), join_keys, "full")
    )
    action = (
        when(isnull("_stored"), "insert")
        .when(
            isnull("_new"),
            when(is_since(stored, history_before), "orphan").otherwise("history"),
        )
        .when(changed_count > 0, "update")
        .otherwise("same")
    )
    changed_fields = when(col("_stored") & col("_new"), changed_count)
    return joined.select(
        *columns(join_keys),
        action.alias("action"),
        changed_fields.alias("changed_fields"),
    )
