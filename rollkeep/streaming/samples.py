"""Streaming jobs over a measurement's samples. Results are independent of arrival order, batching and restarts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct, when

from rollkeep.functions.clock import Duration, event_time
from rollkeep.functions.values import columns, nan_to_null
from rollkeep.operators.downsample import WIDTH, downsample
from rollkeep.operators.gaps import activity, merge_activity
from rollkeep.operators.merge import replace_rows
from rollkeep.operators.schema import BY_HOST
from rollkeep.plans.incremental import IncrementalArchive, IncrementalRollup
from rollkeep.session import union_all
from rollkeep.sinks.table import Table
from rollkeep.streaming.backlog import CombiningMergeTarget
from rollkeep.streaming.runner import TableStreamingQuery, StreamConfig


def start_archive_stream(
    samples_df: DataFrame, archive: IncrementalArchive, config: StreamConfig
) -> TableStreamingQuery:
    """Maintain a thinned archive of all samples read so far."""
    return config.keep(samples_df, archive, archive.reduce)


def start_means_stream(
    samples_df: DataFrame, rollup: IncrementalRollup, config: StreamConfig
) -> TableStreamingQuery:
    """Maintain the thinned means of all samples read so far in the rollup's target table."""
    return config.keep(samples_df, rollup, rollup.reduce)


def start_peaks_stream(
    samples_df: DataFrame,
    table: Table,
    config: StreamConfig,
    keys: Sequence[str] = BY_HOST,
    width: Duration = "1min",
) -> TableStreamingQuery:
    """Maintain one row per series and time bin with the maximum of each numeric field."""
    downsample_max = partial(
        downsample, keys=keys, width=width, agg="max", drop="never"
    )
    return config.keep(
        samples_df,
        CombiningMergeTarget(
            table,
            lambda existing_df, new_df: downsample_max(
                union_all([existing_df, new_df])
            ),
        ),
        downsample_max,
    )


def start_activity_stream(
    samples_df: DataFrame,
    table: Table,
    config: StreamConfig,
    keys: Sequence[str] = BY_HOST,
    max_pause: Duration = WIDTH,
) -> TableStreamingQuery:
    """Maintain activity bins for each series, which ``sessionize_activity`` turns into sessions.

    Storing bins rather than sessions lets a late sample merge two sessions without rewriting either.
    """

    def merge_bins(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_activity(
            existing_df.unionByName(new_df).groupBy(*columns(keys), "time")
        )

    return config.keep(
        samples_df,
        CombiningMergeTarget(table, merge_bins),
        partial(activity, keys=keys, max_pause=max_pause),
    )


def last_values(
    samples_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``last_time`` and each field's latest non-null value per series, breaking ties by greatest value."""
    latest_aggs = []
    for field in (
        name for name in samples_df.columns if name != "time" and name not in keys
    ):
        value = nan_to_null(samples_df, field)
        latest_aggs.append(
            F.max(when(value.isNotNull(), struct("time", value.alias("value"))))[
                "value"
            ].alias(field)
        )
    return samples_df.groupBy(*columns(keys)).agg(
        F.max(event_time(samples_df)).alias("last_time"), *latest_aggs, *extra_aggs
    )


def start_last_values_stream(
    samples_df: DataFrame, table: Table, config: StreamConfig, keys: Sequence[str]
) -> TableStreamingQuery:
    """Maintain one row of ``last_values`` per series in a table without time partitions.

    The state is one row per series however long the stream runs, so it is kept in Spark's state store.
    """
    versioned_df = last_values(samples_df, keys, count("*").alias("_version"))

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        latest_df = updates_df.groupBy(*columns(keys)).agg(
            max_by(struct("*"), "_version").alias("_row")
        )
        return replace_rows(existing_df, latest_df.select("_row.*"), keys).drop(
            "_version"
        )

    return config.keep(
        versioned_df,
        CombiningMergeTarget(table, upsert),
        lambda updates_df: updates_df,
        mode="update",
    )
