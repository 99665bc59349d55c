"""Per-measurement pipeline that turns raw samples into a backup, a report and upserted rollups."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if

from rollkeep.functions.values import all_not_null
from rollkeep.operators.merge import merge_fields, replace_rows
from rollkeep.operators.schema import check_measurement, numeric_fields
from rollkeep.operators.thinning import thin_and_sort, thin_and_deduplicate
from rollkeep.plans.policy import Policy
from rollkeep.sinks.backup import BackupReport, write_ordered_backup
from rollkeep.sinks.outputs import Outputs
from rollkeep.sinks.snapshot import Snapshot
from rollkeep.sinks.table import Table
from rollkeep.store_types import inherit_store_types

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = (
    "measurement string, status string, thinned_rows bigint, retained_rows bigint, "
    "written_rows bigint, backup_bytes bigint, error string"
)


@dataclass(frozen=True)
class Outcome:
    """The result of processing one measurement.

    ``status`` is 'written', 'passthrough' (no numeric field, so samples were written unaggregated),
    'skipped' (no numeric field and passthrough disabled), 'empty' (no rows within retention) or 'failed'.
    Thinned and retained row counts are collected during the backup write, so they are None without a backup.
    ``unfinished`` distinguishes a failure that left work incomplete from a table that is not a measurement.
    """

    measurement: str
    status: str
    thinned_rows: int | None = None
    retained_rows: int | None = None
    written_rows: int | None = None
    backup_bytes: int | None = None
    error: str | None = None
    unfinished: bool = False


def back_up(
    df: DataFrame,
    measurement: str,
    outputs: Outputs,
    policy: Policy = Policy(),
    **metrics: Column,
) -> tuple[BackupReport, Snapshot]:
    """Thin a measurement, back up its full history and write a backup report."""
    check_measurement(df.schema, policy.keys)
    thinned_df = thin_and_sort(df, policy.keys, policy.grain)
    backup = write_ordered_backup(
        thinned_df, outputs.backup_path(measurement), **metrics
    )
    report = BackupReport(
        outputs.bucket_name, measurement, df.columns, backup.rows, backup.size()
    )
    outputs.report(report.key).write_text(report.summary)
    log.info(
        "Backed up %s: %d rows in %d bytes",
        measurement,
        report.thinned_rows,
        report.backup_bytes,
    )
    return report, backup


def get_target_table(
    measurement: str, outputs: Outputs, policy: Policy = Policy()
) -> Table:
    """Return the table that stores a measurement's rollups."""
    return outputs.target(policy.target_name(measurement), policy.keys)


def build_target_rows(samples: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The rollups of thinned samples or, with no numeric field, one sample per series and time."""
    if numeric_fields(samples.schema, policy.keys):
        return policy.downsample(samples)
    return thin_and_deduplicate(samples, policy.keys, policy.grain)


def run_measurement(
    df: DataFrame,
    measurement: str,
    outputs: Outputs,
    now: datetime,
    policy: Policy = Policy(),
    write_fn: Callable[[DataFrame], int] | None = None,
) -> Outcome:
    """Thin, back up, apply retention, downsample, and upsert by series and time.

    A new target preserves the measurement's nanosecond timestamps. Reruns are idempotent. ``write_fn``, if
    given, replaces the upsert and returns the number of rows written.
    """
    check_measurement(df.schema, policy.keys)
    retention_filter = policy.retains(df, now)
    has_numeric_fields = bool(numeric_fields(df.schema, policy.keys))
    if policy.backup:
        report, backup = back_up(
            df, measurement, outputs, policy, retained=count_if(retention_filter)
        )
        outcome = Outcome(
            measurement,
            "empty",
            backup.rows,
            backup.counts["retained"],
            0,
            report.backup_bytes,
        )
        # Reading from the backup avoids thinning twice and verifies that the backup is readable.
        samples = backup.read().where(retention_filter)
        is_empty = not outcome.retained_rows
    else:
        outcome = Outcome(measurement, "empty", written_rows=0)
        retained_df = df.where(retention_filter & all_not_null(policy.keys))
        # Passthrough samples are thinned later, in build_target_rows.
        samples = policy.thin(retained_df) if has_numeric_fields else retained_df
        is_empty = retained_df.isEmpty()
    if is_empty:
        return outcome

    if has_numeric_fields:
        status, merge_fn = "written", merge_fields
    elif policy.passthrough:
        log.warning(
            "%s has no numeric field to downsample; writing its thinned samples as they are",
            measurement,
        )
        status, merge_fn = "passthrough", replace_rows
    else:
        return replace(outcome, status="skipped")
    upsert = partial(
        get_target_table(measurement, outputs, policy).merge,
        combine=partial(merge_fn, on=[*policy.keys, "time"]),
    )
    written_rows = (write_fn or upsert)(
        inherit_store_types(build_target_rows(samples, policy), df.schema)
    )
    return replace(outcome, status=status, written_rows=written_rows)
