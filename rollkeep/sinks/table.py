"""A date-partitioned Parquet table that supports merges and recovers from interrupted writes.

A change rewrites only the affected partitions, using Spark's dynamic partition overwrite. Spark
deletes a partition's old files before moving the new ones in, so a crash in between would lose data.
The affected rows are therefore backed up first. Reads use that backup until the change is committed,
and after a crash the next writer rolls back to it. Concurrent writers are not supported.

    <path>/stored_period=2024-01-02/*.parquet    data files, readable by any Parquet reader
    <path>/stored_period=2023-12-01/_RETIRED     tombstone for a partition removed from the table
    <path>/_last_change.json                     the schema and metadata of the latest change
    <path>/_applied/<label>                      one empty commit marker per completed change
    <path>/_undo/                                rollback data for a change in progress
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    lit,
    raise_error,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from rollkeep.files import Location, ScratchDirectory, escape_path_segment
from rollkeep.functions.clock import DAY, EPOCH, bin_start, day_of
from rollkeep.functions.values import columns
from rollkeep.scratch import work_folder
from rollkeep.session import create_file_per_task_session, map_concurrently
from rollkeep.store_types import (
    restore_store_types,
    store_types,
    match_types,
    with_store_types,
)

log = logging.getLogger(__name__)

PERIOD = "stored_period"
_RETIRED = "_RETIRED"

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def collect_distinct_days(rows: DataFrame) -> list[date]:
    """Collect the distinct dates in the ``time`` column."""
    days_df = rows.select(bin_start(rows, DAY).alias("time")).distinct()
    return [day for (day,) in days_df.select(day_of(days_df)).collect()]


class _WriteMetrics:
    """Observes the row count and distinct dates during a write, avoiding an extra Spark job."""

    def __init__(self, rows: DataFrame):
        self._seen = Observation()
        epoch_day = unix_date(day_of(rows)) if "time" in rows.columns else lit(0)
        self.rows = rows.observe(
            self._seen,
            F.count("*").alias("count"),
            collect_set(epoch_day).alias("days"),
        )

    def count(self) -> int:
        return self._seen.get["count"]

    def days(self) -> list[date]:
        return [
            EPOCH.date() + timedelta(epoch_day) for epoch_day in self._seen.get["days"]
        ]


@dataclass(frozen=True)
class StagedBatch:
    """A batch of rows materialized to shared storage."""

    rows: DataFrame
    count: int
    days: list[date]


def stage_batch(rows: DataFrame, path: str) -> StagedBatch:
    """Materialize ``rows`` to a staging directory, which must not already exist."""
    metrics = _WriteMetrics(rows)
    metrics.rows.write.parquet(path)
    return StagedBatch(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        metrics.count(),
        metrics.days(),
    )


@contextmanager
def as_load(rows: DataFrame) -> Iterator[StagedBatch]:
    """Materialize ``rows`` once for reuse within a ``with`` block."""
    with work_folder(rows.sparkSession, "load") as staging_dir:
        yield stage_batch(rows, staging_dir.path)


def _combine_with_stored(
    existing_df: DataFrame, rows: DataFrame, combine: Combine
) -> DataFrame:
    """Combine new and existing rows, keeping the existing ``time`` type if the two differ."""
    return with_store_types(
        combine(existing_df, match_types(rows, existing_df.schema)),
        store_types(rows.schema),
    )


@dataclass(frozen=True)
class _TableChange:
    """The table schema before and after a change, and the metadata needed to roll it back."""

    label: str
    span_days: int | None
    columns_before: dict | None
    columns_after: dict
    periods: list[str] = field(default_factory=list)
    copied_to: str | None = None
    sort_by: Sequence[str] = ()
    compression: str = "snappy"


@dataclass(frozen=True)
class Table:
    """A table partitioned by ``time`` into periods of ``span_days``, each identified by its start date.

    Choose a span that avoids tiny partitions but keeps them cheap to rewrite. ``None`` puts all rows
    in a single partition, for tables without a time column.
    """

    spark: SparkSession
    path: str
    span_days: int | None = 1
    sort_by: Sequence[str] = ()
    compression: str = "snappy"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table | None:
        """Open the table at ``path`` with the layout of its last write, or return None if it doesn't exist."""
        metadata_file = cls(spark, path)._note
        if not metadata_file.exists():
            return None
        change = _TableChange(**json.loads(metadata_file.read_text()))
        table = cls(
            spark, path, change.span_days, tuple(change.sort_by), change.compression
        )
        return table if table.exists() else None

    def is_foreign(self) -> bool:
        """Return whether the path contains data that isn't a managed table."""
        return (
            any(not name.startswith(("_", ".")) for name in self._root.names())
            and not self._note.exists()
        )

    def exists(self) -> bool:
        change = self._last_change()
        return change is not None and (
            change.columns_before is not None or self.has_applied(change.label)
        )

    def has_applied(self, label: str) -> bool:
        return self._marker(label).exists()

    def period_of(self, day: date) -> date:
        """Return the start date of the partition containing ``day``."""
        epoch_date = EPOCH.date()
        return (
            day - (day - epoch_date) % timedelta(self.span_days)
            if self.span_days
            else epoch_date
        )

    def periods(self) -> list[date]:
        """List the start date of every partition directory."""
        prefix = f"{PERIOD}="
        return [
            date.fromisoformat(name[len(prefix) :])
            for name in self._root.names()
            if name.startswith(prefix)
        ]

    def size(self, days: Collection[date]) -> int:
        """Return the total size in bytes of the partitions containing ``days``."""
        return sum(
            Location(self.spark, path).size()
            for path in self._folders(self._periods_of(days))
        )

    def leftovers(self) -> list[str]:
        """List obsolete directories: tombstoned partitions and rollback data left by interrupted writes."""
        partition_dirs = [
            self._root / f"{PERIOD}={period}" for period in self.periods()
        ]
        undo_dirs = [
            self._root / "_undo" / name for name in (self._root / "_undo").names()
        ]
        return [loc.path for loc in partition_dirs if (loc / _RETIRED).exists()] + [
            loc.path for loc in undo_dirs
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only those containing ``days``. The result is valid until the table changes."""
        self._require_table()
        change = self._last_change()
        periods = None if days is None else self._periods_of(days)
        paths = self._folders(
            self._periods_of(self.periods()) if periods is None else periods
        )
        if self.has_applied(change.label):
            return self._scan(change.columns_after, paths, self.path).drop(PERIOD)
        unchanged_df = self._scan(change.columns_before, paths, self.path).where(
            ~col(PERIOD).isin(change.periods)
        )
        df = unchanged_df.unionByName(self._earlier_rows(change))
        return (df if periods is None else df.where(col(PERIOD).isin(periods))).drop(
            PERIOD
        )

    def read_merged(self, rows: DataFrame | None, combine: Combine) -> DataFrame:
        """Return the table with ``rows``, if given, merged in, without writing the result."""
        if rows is None:
            return self.read()
        return _combine_with_stored(
            self.read() if self.exists() else rows.limit(0), rows, combine
        )

    def create(self, rows: DataFrame, label: str | None = None) -> int:
        """Create the table from ``rows`` and return the row count. The table exists only once the write commits."""
        if self.exists():
            raise FileExistsError(f"there is already a table at {self.path}")
        if self.is_foreign():
            raise FileExistsError(
                f"{self.path} holds other data, and a table needs a folder of its own"
            )
        stale_periods = [period.isoformat() for period in self.periods()]
        change = _TableChange(
            label or uuid.uuid4().hex,
            self.span_days,
            None,
            rows.schema.jsonValue(),
            stale_periods,
        )
        return self._apply(change, self._with_period(rows))

    def merge(self, rows: DataFrame, combine: Combine, label: str | None = None) -> int:
        """Rewrite the affected partitions as ``combine(existing_df, rows)`` and return the ingested row count.

        ``rows`` is evaluated once. ``label`` is an idempotency key: a labeled merge is applied exactly
        once across retries. Provide one whenever merging the same rows again would double-count them.
        """
        if self._is_done(label):
            return 0
        if not self.exists():
            return self.create(
                _combine_with_stored(rows.limit(0), rows, combine), label
            )
        with as_load(rows) as batch:
            self.merge_saved(batch.rows, combine, label, batch.days)
        return batch.count

    def merge_saved(
        self,
        rows: DataFrame,
        combine: Combine,
        label: str | None = None,
        days: Collection[date] | None = None,
    ) -> None:
        """Like ``merge`` but without staging, for rows that are cheap to re-read or whose ``days`` are known."""
        if not self.exists():
            self.create(_combine_with_stored(rows.limit(0), rows, combine), label)
        elif not self._is_done(label):
            days = collect_distinct_days(rows) if days is None else days
            self.rewrite(
                days,
                lambda existing_df: _combine_with_stored(existing_df, rows, combine),
                label,
            )

    def rewrite(
        self,
        days: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite the partitions containing ``days`` with ``transform``, whose output must stay within them."""
        self._rewrite(days, transform, label, rebalance=True)

    def filter(
        self, days: Collection[date], row_filter: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like ``rewrite``, but file by file and without a shuffle. ``row_filter`` must only drop rows."""
        replace(self, spark=create_file_per_task_session(self.spark))._rewrite(
            days, row_filter, None, rebalance=False
        )

    def _rewrite(
        self,
        days: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        label: str | None,
        rebalance: bool,
    ) -> None:
        self._require_table()
        self._undo_stopped_change()
        if self._is_done(label) or not (days or label):
            return
        periods = self._periods_of(days)
        undo_dir = ScratchDirectory(self._root / "_undo", "rows")
        schema = self._last_change().columns_after
        paths = self._folders(periods)
        change = _TableChange(
            label or undo_dir.name,
            self.span_days,
            schema,
            schema,
            periods,
            undo_dir.name if paths else None,
        )
        if paths:
            self._scan(schema, paths, self.path).write.parquet(undo_dir.location.path)
        existing_df = self._earlier_rows(change).drop(PERIOD)
        updated_df = with_store_types(
            transform(existing_df), store_types(StructType.fromJson(schema))
        )
        # Unchanged partitions are read with the new schema, so schema evolution must be additive.
        if incompatible_cols := sorted(
            name for name, _ in set(existing_df.dtypes) - set(updated_df.dtypes)
        ):
            undo_dir.discard()
            raise ValueError(
                f"a change to {self.path} would drop or retype the columns {incompatible_cols}"
            )
        # A row outside the target partitions would overwrite the entire partition it belongs to.
        out_of_range_error = raise_error(
            "a rewritten row lies outside the rewritten periods"
        )
        validated_period = when(col(PERIOD).isin(periods), col(PERIOD)).otherwise(
            out_of_range_error
        )
        change = replace(change, columns_after=updated_df.schema.jsonValue())
        self._apply(
            change,
            self._with_period(updated_df).withColumn(PERIOD, validated_period),
            rebalance,
        )
        undo_dir.discard()

    def retire(self, days: Collection[date], overwrite: bool = False) -> list[str]:
        """Drop the partitions containing ``days`` without reading their rows, and return the paths left to delete.

        By default, partitions are tombstoned so that reads skip them, and deletion is left to their owner. With
        ``overwrite``, they are truncated instead, as when a merge empties a partition, and no paths are returned.
        """
        self._undo_stopped_change()
        periods = self._periods_of(days)
        if overwrite:
            # Selecting only the partition column reads Parquet footers, not row data.
            existing_df = self._scan(
                self._last_change().columns_after, self._folders(periods), self.path
            )
            nonempty_periods = [
                period.isoformat()
                for (period,) in existing_df.select(PERIOD).distinct().collect()
            ]
            self._write_no_rows(existing_df.drop(PERIOD), nonempty_periods)
            restore_store_types(
                self.spark,
                self._folders(nonempty_periods),
                existing_df.schema,
                self.compression,
            )
            return []
        retired_paths = self._folders(periods)
        for path in retired_paths:
            (Location(self.spark, path) / _RETIRED).touch()
        return retired_paths

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _note(self) -> Location:
        return self._root / "_last_change.json"

    def _marker(self, label: str) -> Location:
        return self._root / "_applied" / escape_path_segment(label)

    def _require_table(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")

    def _with_period(self, rows: DataFrame) -> DataFrame:
        if self.span_days is None:
            return rows.withColumn(PERIOD, date_from_unix_date(lit(0)))
        return rows.withColumn(
            PERIOD, bin_start(rows, timedelta(self.span_days)).cast("date")
        )

    def _periods_of(self, days: Collection[date]) -> list[str]:
        return sorted({self.period_of(day).isoformat() for day in days})

    def _folders(self, periods: Collection[str]) -> list[str]:
        """Return the paths of the active partitions in ``periods``, without listing the whole table."""
        partition_dirs = (self._root / f"{PERIOD}={period}" for period in periods)
        return [
            loc.path
            for loc in partition_dirs
            if loc.exists() and not (loc / _RETIRED).exists()
        ]

    def _record(self, change: _TableChange) -> None:
        self._note.write_text(
            json.dumps(
                asdict(
                    replace(change, sort_by=self.sort_by, compression=self.compression)
                )
            )
        )

    def _last_change(self) -> _TableChange | None:
        metadata_file = self._note
        if not metadata_file.exists():
            return None
        change = _TableChange(**json.loads(metadata_file.read_text()))
        if change.span_days != self.span_days:
            raise ValueError(
                f"{self.path} has periods of {change.span_days} days, not {self.span_days}"
            )
        return change

    def _scan(
        self, schema: dict, paths: Sequence[str], base_path: str | None = None
    ) -> DataFrame:
        read_schema = StructType.fromJson(schema).toNullable().add(PERIOD, "date")
        if not paths:
            return self.spark.createDataFrame([], read_schema).limit(0)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", base_path or paths[0])
            .parquet(*paths)
        )

    def _earlier_rows(self, change: _TableChange) -> DataFrame:
        paths = (
            [(self._root / "_undo" / change.copied_to).path] if change.copied_to else []
        )
        return self._scan(change.columns_before, paths)

    def _is_done(self, label: str | None) -> bool:
        return label is not None and self.has_applied(label)

    def _undo_stopped_change(self) -> None:
        change = self._last_change()
        if (
            change is not None
            and change.columns_before is not None
            and not self.has_applied(change.label)
        ):
            self._replace_periods(self._earlier_rows(change), change.periods)
            rollback = _TableChange(
                uuid.uuid4().hex,
                self.span_days,
                change.columns_before,
                change.columns_before,
            )
            self._marker(rollback.label).touch()
            self._record(rollback)
            log.warning(
                "Undid a stopped write to %s; what it left in _undo is no longer used",
                self.path,
            )

    def _apply(
        self, change: _TableChange, df: DataFrame, rebalance: bool = True
    ) -> int:
        self._record(change)
        row_count = self._replace_periods(df, change.periods, rebalance)
        self._marker(change.label).touch()
        return row_count

    def _replace_periods(
        self, df: DataFrame, periods: Collection[str], rebalance: bool = True
    ) -> int:
        if rebalance:
            # Rebalancing writes each small partition as one file and splits large ones across tasks.
            df = (
                df.hint("rebalance", PERIOD) if self.span_days else df.hint("rebalance")
            )
        metrics = _WriteMetrics(df)
        self._overwrite(
            metrics.rows.sortWithinPartitions(PERIOD, *columns(self.sort_by)),
            self.path,
            PERIOD,
        )
        written_periods = set(self._periods_of(metrics.days()))
        # Dynamic overwrite skips partitions with no output rows, so truncate them explicitly.
        self._write_no_rows(df.drop(PERIOD), set(periods) - written_periods)
        if store_types(df.schema):
            restore_store_types(
                self.spark,
                self._folders(written_periods | set(periods)),
                df.schema,
                self.compression,
            )
        return metrics.count()

    def _write_no_rows(self, template_df: DataFrame, periods: Collection[str]) -> None:
        map_concurrently(
            self.spark,
            lambda path: self._overwrite(template_df.limit(0), path),
            self._folders(periods),
        )

    def _overwrite(
        self, rows: DataFrame, path: str, partition_col: str | None = None
    ) -> None:
        rows.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", partition_col, self.compression
        )
