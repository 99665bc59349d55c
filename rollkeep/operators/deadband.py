"""Deadband filter: keep a reading only when it has changed enough or the heartbeat interval has elapsed.

Whether a reading is kept depends on the last kept reading (its anchor), which normally requires a sequential
scan of the series. To parallelize it, each series is split into time slices and filtered exactly in three steps:

1. A slice either starts from an anchor in its lookback window (the preceding heartbeat interval) or keeps
   its first reading unconditionally. Each slice computes its final anchor for every candidate starting anchor.
2. These anchor transitions, usually one or two per slice, are chained along the series.
3. Each slice is filtered from its resolved starting anchor.

All steps are vectorized. Each reading points to the one that would be kept after it, and NumPy computes and
traverses these pointers in a number of iterations that is logarithmic in the slice size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, when

from rollkeep.functions.clock import (
    Duration,
    parse_duration,
    epoch_micros,
    event_time,
    from_epoch_micros,
    duration_micros,
)
from rollkeep.functions.values import columns
from rollkeep.operators.groups import group_offsets, map_groups, rebatch_by_group

# Sentinel that sorts before any reading. As an anchor time, it means "no anchor within one heartbeat".
_MIN_TIMESTAMP = -(2**63)


def _trace_paths(
    successor: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices reachable from ``starts`` and each index's terminal node (a self-loop), by pointer jumping."""
    visited = np.zeros(len(successor), bool)
    visited[starts] = True
    while True:
        visited[successor[visited]] = True
        two_hop = successor[successor]
        if (two_hop == successor).all():
            return np.flatnonzero(visited), successor
        successor = two_hop


@dataclass(frozen=True)
class _DeadbandRule:
    band: float
    heartbeat: int

    def _moved(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        difference = np.maximum(left, right) - np.minimum(left, right)
        # The difference of two signed integers may overflow, but always fits the unsigned type.
        return (
            difference.view(f"u{left.itemsize}")
            if left.dtype.kind == "i"
            else difference
        ) >= self.band

    def _successors(self, slices: pa.Table, offsets: np.ndarray) -> np.ndarray:
        """For each reading, return the index of the next kept reading in its slice, or its own if there is none.

        The search skips power-of-two blocks that stay within both the band and the heartbeat interval.
        """
        times = slices["_micros"].to_numpy()
        values = slices["value"].to_numpy()
        sizes = np.diff(offsets)
        blocks = [(times, values, values)]
        for _ in range(int(sizes.max()).bit_length()):
            pair_starts = np.arange(0, len(blocks[-1][0]), 2)
            reducers = (np.maximum, np.minimum, np.maximum)
            blocks.append(
                [
                    reducer.reduceat(stat, pair_starts)
                    for reducer, stat in zip(reducers, blocks[-1])
                ]
            )
        indices = np.arange(len(times))
        end = np.repeat(offsets[1:], sizes)
        position = indices + 1
        ascending = [(level, 1 << level) for level in range(len(blocks))]
        descending = reversed(range(len(blocks)))
        for level, level_bit in [*ascending, *((level, 0) for level in descending)]:
            active = np.flatnonzero(
                (position < end)
                & (position & ((1 << level) - 1 | level_bit) == level_bit)
            )
            max_time, min_value, max_value = (
                stat[position[active] >> level] for stat in blocks[level]
            )
            changed = self._moved(min_value, values[active]) | self._moved(
                max_value, values[active]
            )
            position[
                active[~changed & (max_time - times[active] < self.heartbeat)]
            ] += (1 << level)
        return np.where(position < end, position, indices)

    def hand_overs(self, slices: pa.Table, offsets: np.ndarray) -> pa.Table:
        """Return each slice's candidate final anchors, with the earliest starting anchor (``_entry``) for each."""
        times = slices["_micros"].to_numpy()
        successor = self._successors(slices, offsets)
        final = _trace_paths(successor, offsets[:0])[1]
        is_lookback = times < slices["_slice"].to_numpy()
        slice_starts = offsets[:-1] + np.add.reduceat(
            is_lookback, offsets[:-1], dtype=int
        )
        non_empty = slice_starts < offsets[1:]
        exits_lookback = ~is_lookback[successor] | (successor == np.arange(len(times)))
        entries = np.flatnonzero(
            is_lookback & exits_lookback & np.repeat(non_empty, np.diff(offsets))
        )
        entries = entries[np.diff(final[entries], prepend=-1) != 0]
        entry_times = np.concatenate(
            [np.full(non_empty.sum(), _MIN_TIMESTAMP), times[entries]]
        )
        return slices.take(
            final[np.concatenate([slice_starts[non_empty], entries])]
        ).append_column("_entry", [entry_times])

    def kept(self, slices: pa.Table, offsets: np.ndarray) -> pa.Table:
        """Return each slice's kept readings with a ``reason``. A row preceding the slice is its starting anchor."""
        path, _ = _trace_paths(self._successors(slices, offsets), offsets[:-1])
        values = slices["value"].to_numpy()[path]
        table = slices.take(path)
        reason = np.where(
            np.isin(path, offsets),
            0,
            np.where(self._moved(values, np.roll(values, 1)), 1, 2),
        )
        with_reason = table.append_column(
            "reason", pa.array(["first", "change", "heartbeat"]).take(reason)
        )
        return with_reason.filter(
            table["_micros"].to_numpy() >= table["_slice"].to_numpy()
        )


def _starting_anchors(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Resolve sorted candidate transitions into the actual anchors, each labelled with the slice it starts."""
    carryover = []
    for chunk in rebatch_by_group(batches, [*keys, "_slice"]):
        table = pa.concat_tables([*carryover, chunk])
        series_offsets, slice_offsets = group_offsets(table, keys), group_offsets(
            table, [*keys, "_slice"]
        )
        entries = table["_entry"].to_numpy()
        times = table["_micros"].to_numpy()
        # Binary search the next slice for the last entry at or before each anchor.
        position, end = (
            np.repeat(bound, np.diff(slice_offsets))
            for bound in (slice_offsets[1:], np.append(slice_offsets[2:], len(table)))
        )
        is_last = np.isin(position, series_offsets)
        for level in reversed(range(int(np.diff(slice_offsets).max()).bit_length())):
            probe = position + (1 << level)
            position = np.where(
                (probe < end) & (entries.take(probe, mode="clip") <= times),
                probe,
                position,
            )
        path, _ = _trace_paths(
            np.where(is_last, np.arange(len(table)), position), series_offsets[:-1]
        )
        anchor_indices = path[~is_last[path]]
        carryover = [table.take(path[-1:])]
        anchors = table.take(anchor_indices).drop_columns(["_slice", "_entry"])
        yield from anchors.append_column(
            "_slice", table["_slice"].take(position[anchor_indices])
        ).to_batches()


def deadband(
    readings: DataFrame,
    keys: Sequence[str],
    band: float,
    heartbeat: Duration = "1h",
    slice_length: Duration = "4h",
) -> DataFrame:
    """Apply a deadband filter and return the kept readings, each with a ``reason``.

    A reading is kept if it is the 'first' in its series, differs from the last kept one by at least ``band``
    ('change'), or otherwise comes at least ``heartbeat`` after it ('heartbeat'). ``readings`` must have one
    ``value`` per series and time. A task holds one slice of a series in memory, and each slice also reads the
    preceding heartbeat interval. ``slice_length`` trades memory against that overlap without affecting the result.
    """
    rule = _DeadbandRule(band, duration_micros(heartbeat))
    length = duration_micros(
        max(parse_duration(slice_length), parse_duration(heartbeat))
    )
    micros_df = readings.select(
        *columns(keys), epoch_micros(event_time(readings)).alias("_micros"), "value"
    )
    offset = pmod("_micros", lit(length))
    start = col("_micros") - offset
    target_slices = when(
        offset >= length - rule.heartbeat, array(start, start + length)
    ).otherwise(array(start))
    sliced = micros_df.withColumn("_slice", start)
    with_lookback = micros_df.withColumn("_slice", explode(target_slices))
    slice_keys = [*keys, "_slice"]
    make_schema = sliced.schema.toNullable

    transitions = map_groups(
        with_lookback,
        slice_keys,
        ["_micros"],
        rule.hand_overs,
        make_schema().add("_entry", "long"),
    )
    sorted_transitions = transitions.repartition(*columns(keys)).sortWithinPartitions(
        *columns(slice_keys), "_entry"
    )
    anchors = sorted_transitions.mapInArrow(
        lambda batches: _starting_anchors(batches, keys), make_schema()
    )
    filtered = map_groups(
        sliced.unionByName(anchors),
        slice_keys,
        ["_micros"],
        rule.kept,
        make_schema().add("reason", "string"),
    )
    return filtered.select(
        *columns(keys),
        from_epoch_micros(col("_micros")).alias("time"),
        "value",
        "reason",
    )
