"""Jobs that process every measurement in a bucket. A failure in one measurement never stops the others."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollkeep.operators.merge import insert_missing
from rollkeep.operators.schema import InvalidMeasurementError
from rollkeep.plans.measurement_run import (
    OUTCOME_COLUMNS,
    Outcome,
    back_up,
    run_measurement,
)
from rollkeep.plans.policy import Policy
from rollkeep.session import map_concurrently, summary_frame
from rollkeep.sinks.backup import BackupReport
from rollkeep.sinks.outputs import Outputs
from rollkeep.sources.bucket import DEFAULT_EXCLUDE_PATTERN, Bucket, measurement_names

log = logging.getLogger(__name__)


def _log_and_summarize_failure(measurement: str, error: Exception) -> str:
    """Log a measurement's failure and return the error message without the JVM stack trace."""
    message = f"{type(error).__name__}: {error}".split("\n\tat ")[0]
    log.warning("Skipping %s: %s", measurement, message)
    log.debug("The failure of %s in full", measurement, exc_info=error)
    return message


def run_measurements(
    process: Callable[[str], Outcome],
    measurements: Sequence[str],
    outputs: Outputs,
    run_id: str | None = None,
) -> list[Outcome]:
    """Process measurements concurrently, recording failures and skipping any already completed under ``run_id``."""

    def try_process(measurement: str) -> Outcome:
        try:
            run_record = outputs.run_record(run_id, measurement) if run_id else None
            if run_record and run_record.exists():
                return Outcome(**json.loads(run_record.read_text()))
            outcome = process(measurement)
            if run_record:
                run_record.write_text(json.dumps(asdict(outcome)))
            return outcome
        except Exception as error:
            unfinished = not isinstance(error, InvalidMeasurementError)
            return Outcome(
                measurement,
                "failed",
                error=_log_and_summarize_failure(measurement, error),
                unfinished=unfinished,
            )

    return map_concurrently(outputs.spark, try_process, measurements)


def run_bucket(
    source: Bucket,
    outputs: Outputs,
    now: datetime,
    policy: Policy = Policy(),
    exclude: str | None = DEFAULT_EXCLUDE_PATTERN,
    run_id: str | None = None,
) -> list[Outcome]:
    """Discover a bucket's measurements and process each one with the same ``now``.

    An interrupted run is always safe to retry. A retry with the same ``run_id`` processes only the
    unfinished measurements. With write-back enabled, the outputs build on the destination bucket's
    existing rollups and are registered in its catalog.
    """
    since = None if policy.backup else policy.cutoff(now)

    def process(measurement: str) -> Outcome:
        return run_measurement(
            source.read(measurement, since), measurement, outputs, now, policy
        )

    if outputs.write_back:
        adopt_rollups(outputs.write_back, outputs, policy)
    outcomes = run_measurements(
        process, measurement_names(source.catalog(), exclude), outputs, run_id
    )
    if outputs.write_back:
        outputs.write_back.register(outputs.target_names())
    return outcomes


def adopt_rollups(source: Bucket, outputs: Outputs, policy: Policy = Policy()) -> None:
    """Perform a one-time import of the bucket's existing rollups into the target tables.

    Call this before the first run so that the targets include rollups whose raw samples no longer exist.
    """
    insert_only_merge = partial(insert_missing, on=[*policy.keys, "time"])

    def import_rollup(name: str) -> None:
        target = outputs.target(name, policy.keys)
        if target.path != source.location(name).path:
            target.merge(source.read(name), insert_only_merge, label="adopted")

    map_concurrently(
        source.spark,
        import_rollup,
        [name for name in source.stored_tables() if name.endswith(policy.suffix)],
    )


def back_up_bucket(
    source: Bucket,
    outputs: Outputs,
    policy: Policy = Policy(),
    exclude: str | None = DEFAULT_EXCLUDE_PATTERN,
) -> list[BackupReport]:
    """Back up every measurement without downsampling, and return the backup reports.

    Missing tables and invalid measurements are skipped. Any other error is raised after the remaining backups finish.
    """

    def back_up_measurement(measurement: str) -> BackupReport | None:
        try:
            return back_up(source.read(measurement), measurement, outputs, policy)[0]
        except InvalidMeasurementError as error:
            _log_and_summarize_failure(measurement, error)
            return None

    reports = map_concurrently(
        source.spark, back_up_measurement, measurement_names(source.catalog(), exclude)
    )
    return [report for report in reports if report]


def outcome_table(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    return summary_frame(
        spark, [asdict(outcome) for outcome in outcomes], OUTCOME_COLUMNS
    )


def report_table(spark: SparkSession, reports: Sequence[BackupReport]) -> DataFrame:
    return summary_frame(
        spark,
        [
            {**asdict(report), "report_key": report.key, "summary": report.summary}
            for report in reports
        ],
        "bucket_name string, measurement string, report_key string, column_names array<string>, "
        "thinned_rows bigint, backup_bytes bigint, summary string",
    )
