"""Buffer micro-batches before merging to limit write amplification.

A merge rewrites every time partition it touches. Batches are therefore staged alongside the stream's
checkpoint until their total size justifies the rewrite, the batch limit is reached, or the stream ends.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollkeep.files import Location, ScratchDirectory
from rollkeep.session import union_all
from rollkeep.sinks.table import StagedBatch, Table, stage_batch


class MergeTarget(Protocol):
    """A target table and its merge logic. The result must not depend on how rows are batched."""

    @property
    def table(self) -> Table:
        """The table that accounts for most of the data rewritten by a merge."""

    def add_saved(self, staged_batch: StagedBatch, label: str) -> None:
        """Merge a staged batch, exactly once per label."""

    def read_with(self, pending_df: DataFrame | None) -> DataFrame:
        """Return the result as if the pending rows, if any, had been merged."""


@dataclass
class _PendingBatches:
    """Backlog state: staged batch schemas keyed by directory, and the last staged label, which is kept across merges."""

    label: str | None = None
    batches: dict[str, dict] = field(default_factory=dict)
    days: list[str] = field(default_factory=list)
    rows: int = 0
    size: int = 0
    merging: bool = False


class Backlog:
    """Stages batches until a merge rewrites at most ``max_rewrite`` times their bytes, or ``max_batches`` are pending."""

    def __init__(
        self,
        folder: Location,
        target: MergeTarget,
        max_rewrite: float,
        max_batches: int,
    ):
        self._folder, self._upkeep = folder, target
        self._max_rewrite = max_rewrite
        self._max_batches = max_batches
        self._made_here: list[ScratchDirectory] = []

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Stage a batch unless it is a replay of the latest one, then merge if a threshold is met."""
        if self._waiting().merging:
            self.merge()
        pending = self._waiting()
        if label == pending.label:
            # A stateful stream commits its state only if the batch is computed.
            batch_df.write.save(format="noop", mode="append")
        else:
            self._made_here.append(batch_dir := ScratchDirectory(self._folder, "batch"))
            staged_batch = stage_batch(batch_df, batch_dir.location.path)
            pending = _PendingBatches(
                label,
                pending.batches | {batch_dir.name: batch_df.schema.jsonValue()},
                sorted({*pending.days, *map(date.isoformat, staged_batch.days)}),
                pending.rows + staged_batch.count,
                pending.size + batch_dir.location.size(),
            )
            self._record(pending)
        rewrite_bytes = self._upkeep.table.size(
            list(map(date.fromisoformat, pending.days))
        )
        if (
            rewrite_bytes <= self._max_rewrite * pending.size
            or len(pending.batches) >= self._max_batches
        ):
            self.merge()

    def merge(self) -> None:
        """Merge all pending batches into the table. An interrupted merge is retried with the same batches and label."""
        pending = self._waiting()
        if pending.batches:
            pending.merging = True
            self._record(pending)
            days = list(map(date.fromisoformat, pending.days))
            self._upkeep.add_saved(
                StagedBatch(self._rows(pending), pending.rows, days), pending.label
            )
            self._record(_PendingBatches(pending.label))
        while self._made_here:
            self._made_here.pop().discard()

    def read(self) -> DataFrame:
        """Return the result with pending batches merged on read. Valid until the next merge."""
        pending = self._waiting()
        has_unmerged = pending.batches and not self._upkeep.table.has_applied(
            pending.label
        )
        return self._upkeep.read_with(self._rows(pending) if has_unmerged else None)

    def _rows(self, pending: _PendingBatches) -> DataFrame:
        return union_all(
            self._folder.spark.read.schema(StructType.fromJson(schema)).parquet(
                (self._folder / name).path
            )
            for name, schema in pending.batches.items()
        )

    def _waiting(self) -> _PendingBatches:
        state_file = self._folder / "waiting.json"
        return (
            _PendingBatches(**json.loads(state_file.read_text()))
            if state_file.exists()
            else _PendingBatches()
        )

    def _record(self, pending: _PendingBatches) -> None:
        (self._folder / "waiting.json").write_text(json.dumps(asdict(pending)))


@dataclass(frozen=True)
class CombiningMergeTarget:
    """A ``MergeTarget`` that merges rows into a table using ``combine(existing_df, new_df)``."""

    table: Table
    combine: Callable[[DataFrame, DataFrame], DataFrame]

    def add_saved(self, staged_batch: StagedBatch, label: str) -> None:
        self.table.merge_saved(
            staged_batch.rows, self.combine, label, staged_batch.days
        )

    def read_with(self, pending_df: DataFrame | None) -> DataFrame:
        return self.table.read_merged(pending_df, self.combine)
