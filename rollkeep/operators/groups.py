"""Apply a Python function to batches of small, sorted groups.

``applyInArrow`` adds about a millisecond of overhead per group, more than it takes to process a day of
a low-volume series. Instead, each task streams its rows in batches aligned to group boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollkeep.functions.values import columns


def group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each group in a sorted table, followed by the row count."""
    run_ends = [
        pc.run_end_encode(table[key].combine_chunks()).run_ends.to_numpy()
        for key in keys
    ]
    return np.unique(np.concatenate([[0, len(table)], *run_ends]))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        last_start = group_offsets(pa.table(batch), keys)[-2]
        if last_start:
            yield pa.Table.from_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func(table, offsets)`` to batches of complete groups, where group i is ``offsets[i]:offsets[i + 1]``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, keys):
            yield from func(table, group_offsets(table, keys)).to_batches()

    sorted_df = df.repartition(*columns(keys)).sortWithinPartitions(
        *columns(dict.fromkeys([*keys, *order]))
    )
    return sorted_df.mapInArrow(process_partition, schema.toNullable())
