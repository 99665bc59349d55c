"""Command-line interface. Run ``python -m rollkeep <command>``, or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from rollkeep.operators.downsample import AGGREGATIONS, DROP_RULES
from rollkeep.operators.quality import compare_with_backup
from rollkeep.operators.retention import DEFAULT_RETENTION, cutoff
from rollkeep.plans.bucket_run import adopt_rollups, back_up_bucket, run_bucket
from rollkeep.plans.erasure import erase_tagged
from rollkeep.plans.maintenance import backfill, purge_expired
from rollkeep.plans.measurement_run import get_target_table
from rollkeep.plans.policy import Policy
from rollkeep.queries import all_queries
from rollkeep.session import build_session
from rollkeep.sinks.backup import read_backup
from rollkeep.sinks.export import to_points, write_lines
from rollkeep.sinks.outputs import Outputs
from rollkeep.sinks.snapshot import write_snapshot
from rollkeep.sinks.table import Table
from rollkeep.sources.bucket import DEFAULT_EXCLUDE_PATTERN, Bucket


def _print_json(**record: object) -> None:
    print(json.dumps(record))


def _resolve_outputs(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    outputs = Outputs.under(
        spark,
        args.bucket,
        args.output,
        args.write_back and Bucket(spark, args.write_back),
    )
    return replace(outputs, backups=args.backups or outputs.backups)


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Back up and downsample every measurement in a bucket."""
    source = Bucket(spark, args.source)
    outputs = _resolve_outputs(spark, args)
    adopt_rollups(source, outputs, args.policy)
    outcomes = run_bucket(
        source, outputs, args.now, args.policy, args.exclude, args.run_id
    )
    for outcome in outcomes:
        _print_json(**asdict(outcome))
    return int(
        any(
            outcome.unfinished or args.strict and outcome.status == "failed"
            for outcome in outcomes
        )
    )


def _backup(spark: SparkSession, args: argparse.Namespace) -> int:
    """Back up every measurement in a bucket, without downsampling."""
    for report in back_up_bucket(
        Bucket(spark, args.source),
        _resolve_outputs(spark, args),
        args.policy,
        args.exclude,
    ):
        _print_json(**asdict(report))
    return 0


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare a backup with its source and save mismatches by series and day; exit with 1 if there are any."""
    source_df = args.policy.thin(Bucket(spark, args.source).read(args.measurement))
    backup_df = read_backup(
        spark, _resolve_outputs(spark, args).backup_path(args.measurement)
    )
    mismatches = write_snapshot(
        compare_with_backup(source_df, backup_df, args.policy.keys).where("NOT intact"),
        args.to,
    )
    _print_json(
        measurement=args.measurement,
        damaged_series_days=mismatches.rows,
        folder=mismatches.folder.path,
    )
    return int(mismatches.rows > 0)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill a measurement's missing rollups for expired history from its backup."""
    outputs = _resolve_outputs(spark, args)
    policy = args.policy
    backup_df = read_backup(spark, outputs.backup_path(args.measurement))
    end_time = args.now if policy.horizon is None else cutoff(args.now, policy.horizon)
    inserted_df = backfill(
        backup_df, get_target_table(args.measurement, outputs, policy), end_time, policy
    )
    _print_json(measurement=args.measurement, inserted_rows=inserted_df.count())
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export a measurement's rollups within the retention period as line protocol."""
    policy = args.policy
    rollups_df = get_target_table(
        args.measurement, _resolve_outputs(spark, args), policy
    ).read()
    retained_df = rollups_df.where(policy.retains(rollups_df, args.now))
    export = write_lines(
        to_points(retained_df, policy.target_name(args.measurement), policy.keys),
        args.to,
    )
    _print_json(
        measurement=args.measurement, points=export.rows, folder=export.folder.path
    )
    return 0


def _purge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Purge expired rows from a table managed by this library."""
    table = Table.open(spark, args.table)
    if table is None:
        raise FileNotFoundError(f"there is no managed table at {args.table}")
    _print_json(
        table=args.table,
        left_to_delete=purge_expired(table, args.now, args.horizon, args.overwrite),
    )
    return 0


def _erase(spark: SparkSession, args: argparse.Namespace) -> int:
    """Erase series whose tag has only ever had the given value from managed tables, backups and targets."""
    source = Bucket(spark, args.source)
    outputs = _resolve_outputs(spark, args)
    for erasure in erase_tagged(
        source, outputs, args.measurement, args.tag, args.value, args.policy.keys
    ):
        _print_json(**asdict(erasure))
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a built-in query on a bucket of Windows telemetry and save the result as Parquet."""
    query = all_queries()[args.name]
    options = {
        name: getattr(args, name)
        for name in ("now", "output")
        if name in inspect.signature(query).parameters
    }
    if args.output and "output" not in options:
        raise ValueError(f"{args.name} keeps and reads no lasting output")
    result = write_snapshot(query(spark, args.source, **options), args.to)
    _print_json(query=args.name, rows=result.rows, folder=result.folder.path)
    return 0


def _option_parser(*flags: str, **kwargs: object) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


def _run_options() -> argparse.ArgumentParser:
    """Build the parent parser for a bucket's output location and policy options."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.set_defaults(**asdict(Policy()))
    parser.add_argument("--bucket", required=True, help="the bucket's name")
    parser.add_argument(
        "--output", required=True, help="the folder for targets, backups and reports"
    )
    parser.add_argument("--backups", help="keep the backups in this folder instead")
    parser.add_argument(
        "--write-back",
        metavar="BUCKET",
        help="keep the targets as tables of this bucket's folder",
    )
    parser.add_argument("--keys", nargs="+", help="the tags that name a series (host)")
    parser.add_argument(
        "--grain", help="keep the latest samples per grain (%(default)s)"
    )
    parser.add_argument("--width", help="the width of a bin (%(default)s)")
    parser.add_argument(
        "--agg",
        choices=list(AGGREGATIONS),
        help="what a bin keeps of each field (%(default)s)",
    )
    parser.add_argument(
        "--drop",
        choices=DROP_RULES,
        help="which fields a dropped bin lacks (%(default)s)",
    )
    parser.add_argument(
        "--horizon",
        help="how far back to downsample, or 'none' for all history (%(default)s)",
    )
    parser.add_argument(
        "--whole-bins", action="store_true", help="skip the bin that the cutoff splits"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollkeep", description="Archive and downsample time-series tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    start_time = datetime.now(timezone.utc)
    now = _option_parser(
        "--now",
        type=datetime.fromisoformat,
        default=start_time,
        help="UTC unless it has a zone (the clock)",
    )

    def add_command(
        name: str, job: Callable[..., int], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[*parents, now], help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    source = _option_parser(
        "--source",
        required=True,
        help="the folder that holds <table>.parquet for each table",
    )
    exclude = _option_parser(
        "--exclude",
        default=DEFAULT_EXCLUDE_PATTERN,
        help="a pattern of tables to leave out (%(default)s)",
    )
    measurement = _option_parser(
        "--measurement", required=True, help="the name of the raw table"
    )
    destination = _option_parser(
        "--to", required=True, help="the folder for the result"
    )

    run = add_command("run", _run, source, _run_options(), exclude)
    run.add_argument(
        "--no-backup", dest="backup", action="store_false", help="downsample only"
    )
    run.add_argument(
        "--no-passthrough",
        dest="passthrough",
        action="store_false",
        help="skip tables without numbers",
    )
    run.add_argument(
        "--run-id",
        help="a restart under the same id skips the measurements that are done",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 for absent and unfit tables too",
    )
    add_command("backup", _backup, source, _run_options(), exclude)
    add_command("verify", _verify, source, measurement, destination, _run_options())
    add_command("backfill", _backfill, measurement, _run_options())
    add_command("export", _export, measurement, destination, _run_options())
    purge = add_command(
        "purge",
        _purge,
        _option_parser("--table", required=True, help="the table's folder"),
    )
    purge.add_argument(
        "--horizon",
        default=DEFAULT_RETENTION,
        help="how far back rows stay (%(default)s)",
    )
    purge.add_argument(
        "--overwrite",
        action="store_true",
        help="empty the expired periods instead of marking them",
    )
    erase = add_command("erase", _erase, source, measurement, _run_options())
    erase.add_argument(
        "--tag",
        required=True,
        help="the measurement's tag that tells the series, such as site",
    )
    erase.add_argument("--value", required=True, help="the tag's value, exactly")
    query = add_command("query", _query, source, destination)
    query.add_argument(
        "--output",
        help="the folder in which jobs keep their tables from one start to the next",
    )
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its results as JSON Lines, and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    policy_kwargs = {
        field.name: getattr(args, field.name)
        for field in fields(Policy)
        if field.name in args
    }
    if policy_kwargs.get("horizon") == "none":
        policy_kwargs["horizon"] = None
    try:
        args.policy = Policy(**policy_kwargs)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rollkeep").setLevel(logging.INFO)
    return args.job(SparkSession.getActiveSession() or build_session(), args)
