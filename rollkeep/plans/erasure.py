"""Erase series, such as the hosts of a decommissioned site, from every storage layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, count, count_distinct

from rollkeep.functions.values import all_not_null, column, columns
from rollkeep.operators.schema import BY_HOST
from rollkeep.scratch import broadcast_if_small, materialized
from rollkeep.session import map_concurrently, summary_frame
from rollkeep.sinks.backup import read_backup, write_backup
from rollkeep.sinks.outputs import Outputs
from rollkeep.sinks.table import Table, collect_distinct_days
from rollkeep.sources.bucket import ROLLUP_NAME_PATTERN, Bucket

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Erased series and row counts, and the remaining row count, for one 'raw', 'backup' or 'rollup' table.

    ``left_to_delete`` lists the table's ``leftovers``. They may contain erased rows, and their owner must delete them.
    """

    layer: str
    table_name: str
    erased_series: int
    erased_rows: int
    kept_rows: int
    left_to_delete: list[str]


@dataclass(frozen=True)
class _ErasureTarget:
    layer: str
    name: str
    read: Callable[[], DataFrame]
    erase: Callable[[DataFrame], None]
    leftovers: Callable[[], list[str]] = list


def find_exclusive_series(
    rows: DataFrame, tag: str, value: str, keys: Sequence[str] = BY_HOST
) -> DataFrame:
    """Return the series whose only reported value for ``tag`` is ``value``. Nulls are ignored."""
    grouped = rows.where(all_not_null([*keys, tag])).groupBy(*columns(keys))
    return (
        grouped.agg(bool_and(column(tag) == value).alias("_only"))
        .where("_only")
        .drop("_only")
    )


def _exclude_series(rows: DataFrame, series: DataFrame) -> DataFrame:
    return rows.join(series, series.columns, "left_anti").select(*columns(rows.columns))


def _erase_from_table(table: Table, series: DataFrame) -> None:
    table.filter(
        collect_distinct_days(table.read().join(series, series.columns, "left_semi")),
        partial(_exclude_series, series=series),
    )


def _erase_from_backup(spark: SparkSession, path: str, series: DataFrame) -> None:
    write_backup(
        _exclude_series(read_backup(spark, path), series), path, series.columns
    )


def _find_erasure_targets(
    source: Bucket, outputs: Outputs, keys: Sequence[str]
) -> list[_ErasureTarget]:
    managed_tables = {
        name: table
        for name in source.stored_tables()
        if (table := source.managed(name))
    }
    if unmanaged_names := sorted(set(source.stored_tables()) - set(managed_tables)):
        log.warning(
            "These plain Parquet tables belong to the bucket's owner and are not rewritten: %s",
            unmanaged_names,
        )
    output_tables = [
        (name, outputs.target(name, keys)) for name in outputs.target_names()
    ]
    targets_by_path, spark = {}, source.spark
    for name, table in [*managed_tables.items(), *output_tables]:
        layer = "rollup" if ROLLUP_NAME_PATTERN in name else "raw"
        targets_by_path[table.path] = _ErasureTarget(
            layer, name, table.read, partial(_erase_from_table, table), table.leftovers
        )
    for name in outputs.backup_names():
        path = outputs.backup_path(name)
        read = partial(read_backup, spark, path)
        erase = partial(_erase_from_backup, spark, path)
        targets_by_path[path] = _ErasureTarget("backup", name, read, erase)
    return list(targets_by_path.values())


def _erase(stored: _ErasureTarget, series: DataFrame) -> ErasureResult | None:
    rows, keys = stored.read(), series.columns
    if not set(keys) <= set(rows.columns):
        return None
    match_counts = (
        rows.join(series, keys, "left_semi")
        .agg(count_distinct(*columns(keys)), count("*"))
        .first()
    )
    if any(match_counts):
        stored.erase(series)
    return ErasureResult(
        stored.layer,
        stored.name,
        *match_counts,
        stored.read().count(),
        stored.leftovers(),
    )


def erase_tagged(
    source: Bucket,
    outputs: Outputs,
    measurement: str,
    tag: str,
    value: str,
    keys: Sequence[str] = BY_HOST,
) -> list[ErasureResult]:
    """Erase the series matched by ``find_exclusive_series`` from the bucket's tables, backups and target tables.

    Only the periods and backups with matching rows are rewritten; all other rows are unchanged. The series are looked
    up in ``measurement``, which is processed last so that a retry after an interruption can still find them and finish.
    """
    targets = _find_erasure_targets(source, outputs, keys)
    deferred_targets = [
        target
        for target in targets
        if (target.layer, target.name) == ("raw", measurement)
    ]
    with materialized(
        find_exclusive_series(source.read(measurement), tag, value, keys),
        "erased-series",
    ) as series:
        erase = partial(_erase, series=broadcast_if_small(series))
        results = map_concurrently(
            source.spark,
            erase,
            [target for target in targets if target not in deferred_targets],
        )
        return list(filter(None, [*results, *map(erase, deferred_targets)]))


def erasure_table(spark: SparkSession, results: Sequence[ErasureResult]) -> DataFrame:
    ddl = "layer string, table_name string, erased_series bigint, erased_rows bigint, kept_rows bigint"
    return summary_frame(spark, [asdict(result) for result in results], ddl)
