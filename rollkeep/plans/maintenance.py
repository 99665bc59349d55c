"""Maintenance jobs for stored measurements and rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnotnull, isnull

from rollkeep.functions.clock import (
    Duration,
    parse_bin_width,
    floor_to_bin,
    with_event_time,
)
from rollkeep.operators.downsample import by_bin, merge_summaries, summarize
from rollkeep.operators.merge import insert_missing, replace_rows, anti_join
from rollkeep.operators.quality import (
    FieldLimits,
    deduplicate_with_counts,
    rejection_reason,
)
from rollkeep.operators.retention import (
    DEFAULT_RETENTION,
    cutoff,
    is_retained,
    retain,
    split_at,
)
from rollkeep.operators.schema import BY_HOST, check_measurement
from rollkeep.plans.policy import Policy
from rollkeep.scratch import materialize, materialized
from rollkeep.session import run_concurrently, map_concurrently
from rollkeep.sinks.outputs import Outputs
from rollkeep.sinks.snapshot import Snapshot, sort_globally, write_snapshot
from rollkeep.sinks.table import Table
from rollkeep.store_types import inherit_store_types


def purge_expired(
    table: Table,
    now: datetime,
    horizon: Duration = DEFAULT_RETENTION,
    overwrite: bool = False,
) -> list[str]:
    """Remove rows at or before the retention cutoff. Only the partition containing the cutoff is read.

    Earlier partitions are identified by name. With ``overwrite`` they are rewritten as empty, so no Parquet
    reader sees expired rows. Otherwise they are only marked as expired and returned for their owner to delete.
    """
    cutoff_period = table.period_of(cutoff(now, horizon).date())
    expired_periods = [period for period in table.periods() if period < cutoff_period]
    df = table.read([cutoff_period])
    retention_filter = is_retained(df, now, horizon)
    expired_count, retained_count = df.agg(
        count_if(~retention_filter), count_if(retention_filter)
    ).first()
    if expired_count and retained_count:
        table.rewrite(
            [cutoff_period], lambda existing_df: retain(existing_df, now, horizon)
        )
    elif expired_count:
        expired_periods.append(cutoff_period)
    return table.retire(expired_periods, overwrite)


def backfill(
    backup: DataFrame, target: Table, until: datetime, policy: Policy = Policy()
) -> DataFrame:
    """Backfill the target's missing rollups from a backup, for whole bins before ``until``.

    Existing rows are never overwritten. Returns the inserted rows.
    """
    merge_keys = [*policy.keys, "time"]
    history_df, _ = split_at(backup, floor_to_bin(until, policy.width))
    rollups = policy.downsample(history_df)
    if target.exists():
        target_df, _ = split_at(target.read(), until)
        rollups = anti_join(rollups, with_event_time(target_df), merge_keys)
    inserted_df = materialize(rollups, "backfill")
    target.merge_saved(
        inherit_store_types(inserted_df, backup.schema),
        lambda existing_df, new_df: insert_missing(existing_df, new_df, merge_keys),
    )
    return inserted_df


def compact_measurement(
    df: DataFrame, path: str, tags: Sequence[str], keys: Sequence[str] = BY_HOST
) -> Snapshot:
    """Deduplicate a measurement and write it sorted by series and time, flagging conflicts."""
    return write_snapshot(
        sort_globally(deduplicate_with_counts(df, tags), [*keys, "time"]), path
    )


def validate_measurement(
    df: DataFrame,
    clean_path: str,
    quarantine_path: str,
    now: datetime,
    limits: FieldLimits,
    keys: Sequence[str] = BY_HOST,
) -> tuple[Snapshot, Snapshot]:
    """Split a measurement into a clean table and a quarantine table with a rejection ``reason`` column."""
    check_measurement(df.schema, keys)
    validated_df = df.withColumn("reason", rejection_reason(df, now, limits, keys))
    clean, quarantine = run_concurrently(
        df.sparkSession,
        lambda: write_snapshot(
            validated_df.where(isnull("reason")).drop("reason"), clean_path
        ),
        lambda: write_snapshot(
            validated_df.where(isnotnull("reason")), quarantine_path
        ),
    )
    return clean, quarantine


def write_tiers(
    values: DataFrame,
    name: str,
    outputs: Outputs,
    widths: Sequence[str] = ("10min", "1h", "1d"),
    keys: Sequence[str] = BY_HOST,
) -> dict[str, Table]:
    """Upsert a gauge's summaries into one table per width, ``<name>_<width>_downsampled``.

    The samples are read once, for the first and finest width. Coarser tiers are aggregated from that
    tier, so all tiers are consistent. ``values`` must cover whole bins of the widest tier.
    """
    finest, *coarser = widths
    if any(parse_bin_width(width) % parse_bin_width(finest) for width in coarser):
        raise ValueError(
            f"every tier's width must be a multiple of the first, {finest}"
        )
    tables = {
        width: outputs.target(f"{name}_{width}_downsampled", keys) for width in widths
    }
    with materialized(summarize(values, keys, finest), "finest-tier") as summaries:

        def write_tier(width: str) -> None:
            tier_df = (
                summaries
                if width == finest
                else merge_summaries(by_bin(summaries, keys, width))
            )
            tables[width].merge(
                tier_df,
                lambda existing_df, new_df: replace_rows(
                    existing_df, new_df, [*keys, "time"]
                ),
            )

        map_concurrently(outputs.spark, write_tier, widths)
    return tables
