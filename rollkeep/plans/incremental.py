"""Incrementally maintained archives and rollups.

Each batch of new samples has a unique label and may contain arbitrarily late data. A batch rewrites
only the days it affects and is applied exactly once, so all batches can safely be replayed after an
interruption. The result never depends on how the samples were split into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollkeep.files import Location, escape_path_segment
from rollkeep.functions.clock import parse_bin_width, day_of, time_literal, timestamp
from rollkeep.functions.values import all_not_null, column, row_hash
from rollkeep.operators.downsample import drop_incomplete
from rollkeep.operators.merge import anti_join
from rollkeep.operators.schema import check_measurement
from rollkeep.operators.totals import (
    merge_totals,
    aggregate_totals_by_timestamp,
    latest_totals,
    compute_affected_bin_means,
    get_summed_fields,
)
from rollkeep.plans.policy import Policy
from rollkeep.session import union_all
from rollkeep.sinks.backup import BACKUP_CODEC
from rollkeep.sinks.ledger import Ledger
from rollkeep.sinks.outputs import ROLLUP_SPAN_DAYS
from rollkeep.sinks.table import StagedBatch, Table, as_load
from rollkeep.store_types import match_types


@contextmanager
def _track_changed_days(
    rows: DataFrame, time: str, identity: Sequence[str], seen: Location
) -> Iterator[DataFrame | None]:
    """Yield the rows of days whose row count or checksum changed, or None if no day changed.

    The days are marked as seen only after the ``with`` block succeeds. Rows can arrive late, so no
    time range is ever final. Change detection requires a scan of a few columns.
    """
    hashed_df = rows.select(
        column(time).alias("time"),
        row_hash([time, *identity]).cast("decimal(38,0)").alias("digest"),
    )
    daily_stats = (
        hashed_df.groupBy(day_of(hashed_df))
        .agg(F.count("*"), F.sum("digest"))
        .collect()
    )
    seen_markers = set(seen.names())
    new_markers = {
        day: marker
        for day, count, digest in daily_stats
        if (marker := f"{day}_{count}_{digest}") not in seen_markers
    }
    if new_markers:
        min_time_filter = column(time) >= time_literal(
            hashed_df, datetime.fromordinal(min(new_markers).toordinal())
        )
        yield rows.where(min_time_filter & day_of(rows, time).isin(list(new_markers)))
    else:
        yield None
    for marker in new_markers.values():
        (seen / marker).touch()


def split_into_batches(
    log: DataFrame, checkpoint_dir: Location, boundaries: Sequence[datetime] = ()
) -> Iterator[tuple[DataFrame, str]]:
    """Yield a growing log's unprocessed writes as ``(batch, label)`` pairs, split at ``received_at`` boundaries.

    Each batch is defined by the write IDs recorded in ``checkpoint_dir``, so ties, late records and changed
    boundaries never drop or duplicate a write. A batch is committed when the next one is requested;
    otherwise the next call replays it.
    """
    ledger = Ledger(checkpoint_dir.spark, (checkpoint_dir / "ids").path)
    pending_file = checkpoint_dir / "pending"
    if label := pending_file.exists() and pending_file.read_text():
        yield ledger.recorded_as(log, label), label
    for log_prefix in [
        *(
            log.where(col("received_at") < timestamp(boundary))
            for boundary in sorted(boundaries)
        ),
        log,
    ]:
        with _track_changed_days(
            log_prefix, "received_at", ["write_id"], checkpoint_dir / "days"
        ) as writes:
            if writes is not None:
                pending_file.write_text(label := uuid.uuid4().hex)
                ledger.record(batch := ledger.first_deliveries(writes, label), label)
                yield batch, label
    pending_file.write_text("")


@dataclass(frozen=True)
class IncrementalArchive:
    """A GZIP Parquet archive, partitioned by day, equivalent to thinning all samples received so far."""

    spark: SparkSession
    path: str
    policy: Policy = Policy()

    @property
    def table(self) -> Table:
        return Table(
            self.spark,
            self.path,
            sort_by=(*self.policy.keys, "time"),
            compression=BACKUP_CODEC,
        )

    def reduce(self, samples: DataFrame) -> DataFrame:
        """Validate the schema and drop rows with null keys, preparing samples for ``add_saved``."""
        check_measurement(samples.schema, self.policy.keys)
        return samples.where(all_not_null(self.policy.keys))

    def add(self, samples: DataFrame, label: str) -> None:
        """Merge samples into the archive. A later sample replaces its grain's archived rows; ties are all kept."""
        self.table.merge_saved(self.reduce(samples), self._thin_together, label)

    def add_saved(self, batch: StagedBatch, label: str) -> None:
        self.table.merge_saved(batch.rows, self._thin_together, label, batch.days)

    def read_with(self, rows: DataFrame | None) -> DataFrame:
        return self.table.read_merged(rows, self._thin_together)

    def catch_up(self, source: DataFrame) -> None:
        """Merge new rows from a table that holds either the full history or all unexpired samples.

        Only changed days are read in full and merged. Each row is archived with the larger of its duplicate
        counts in the source and the archive, so the operation is idempotent.
        """
        source = self.reduce(source)
        marker_dir = Location(self.spark, self.path) / "_days"
        with _track_changed_days(
            source, "time", self.policy.keys, marker_dir
        ) as changed_df:
            if changed_df is not None:
                self.table.merge(
                    self.policy.thin(changed_df), self._thin_without_doubling
                )
            elif not self.table.exists():
                self.table.create(source.limit(0))

    def _thin_together(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return self.policy.thin(union_all([existing_df, new_df]))

    def _thin_without_doubling(
        self, existing_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        existing_df, new_df = union_all([existing_df, new_df.limit(0)]), union_all(
            [existing_df.limit(0), new_df]
        )
        return self._thin_together(existing_df, new_df.exceptAll(existing_df))


@dataclass(frozen=True)
class IncrementalRollup:
    """A target table holding the binned means of all thinned samples so far. Retention is not applied.

    A mean alone can't be updated when a late sample replaces earlier ones. The ``totals`` table
    therefore stores each grain's latest timestamp with the sums and counts of the samples at that
    timestamp, and the bins affected by a batch are recomputed from those.
    """

    totals: Table
    target: Table
    policy: Policy = Policy()
    count_as: str | None = None

    def __post_init__(self) -> None:
        if self.policy.agg != "mean":
            raise ValueError("an incremental rollup keeps means only")
        if parse_bin_width(self.policy.width) % parse_bin_width(self.policy.grain):
            raise ValueError("the bin width must be a multiple of the grain")

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        path: str,
        measurement: str,
        policy: Policy = Policy(),
        count_as: str | None = None,
    ) -> IncrementalRollup:
        """Build a measurement's rollup with its target and totals tables under ``path``."""
        target_path = (
            Location(spark, path) / escape_path_segment(policy.target_name(measurement))
        ).path
        sort_cols = (*policy.keys, "time")
        return cls(
            Table(spark, f"{target_path}_totals"),
            Table(spark, target_path, ROLLUP_SPAN_DAYS, sort_cols),
            policy,
            count_as,
        )

    @property
    def table(self) -> Table:
        return self.totals

    def reduce(self, samples: DataFrame) -> DataFrame:
        """Validate the schema and compute each grain's latest totals, preparing samples for ``add_saved``."""
        check_measurement(samples.schema, self.policy.keys)
        return latest_totals(
            aggregate_totals_by_timestamp(samples, self.policy.keys),
            self.policy.keys,
            self.policy.grain,
        )

    def add(self, samples: DataFrame, label: str) -> None:
        """Upsert the bins affected by the samples, and delete any that become incomplete."""
        if not self.target.has_applied(label):
            with as_load(self.reduce(samples)) as batch:
                self.add_saved(batch, label)

    def add_saved(self, batch: StagedBatch, label: str) -> None:
        self.totals.merge_saved(batch.rows, self._add_totals, label, batch.days)
        totals = self.totals.read(batch.days)
        upsert = partial(self._upsert_complete, get_summed_fields(totals))
        self.target.merge_saved(
            self._means(totals, batch.rows), upsert, label, batch.days
        )

    def read_with(self, rows: DataFrame | None) -> DataFrame:
        if rows is None:
            return self.target.read()
        totals = self.totals.read_merged(rows, self._add_totals)
        upsert = partial(self._upsert_complete, get_summed_fields(totals))
        return self.target.read_merged(self._means(totals, rows), upsert)

    def catch_up(
        self,
        log: DataFrame,
        to_samples: Callable[[DataFrame], DataFrame],
        boundaries: Sequence[datetime] = (),
    ) -> None:
        """Parse and apply only the writes added to the log since the last call."""
        for batch, label in split_into_batches(
            log, Location(log.sparkSession, f"{self.target.path}_loads"), boundaries
        ):
            self.add(to_samples(batch), label)
        if not self.target.exists():
            self.add(to_samples(log.limit(0)), "no-records")

    def _add_totals(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_totals(existing_df, new_df, self.policy.keys, self.policy.grain)

    def _means(self, totals: DataFrame, batch_df: DataFrame) -> DataFrame:
        batch_df = match_types(batch_df, totals.schema)
        return compute_affected_bin_means(
            totals, batch_df, self.policy.keys, self.policy.width, self.count_as
        )

    def _upsert_complete(
        self, fields: Sequence[str], existing_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        unchanged_df = anti_join(existing_df, new_df, [*self.policy.keys, "time"])
        return union_all(
            [unchanged_df, drop_incomplete(new_df, fields, self.policy.drop)]
        )
