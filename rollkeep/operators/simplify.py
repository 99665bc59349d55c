"""Line simplification for gauges (Douglas and Peucker, 1973).

A curve is one day of one series. Its endpoints are kept. Each segment between two kept points is then split
recursively at the point with the greatest vertical distance from its line, if that distance exceeds the tolerance.

No task has to load a long curve in full. Points are sorted by curve and time and streamed through the tasks, which
simplify each short curve as soon as it is complete. Long curves, and those at a partition boundary, are split into
blocks of bounded size. When a segment spans blocks, its farthest point is always on a block's convex hull. A task
therefore loads the segment's two end blocks in full and only the hulls of those in between, and keeps splitting while
the farthest point is in a fully loaded block. Otherwise the segment is deferred to the next pass, which loads that
block too. The number of passes thus scales with the longest curve's block count, not with the number of kept points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, struct, when

from rollkeep.functions.clock import (
    DAY,
    bin_start,
    epoch_micros,
    event_time,
    from_epoch_micros,
)
from rollkeep.functions.values import any_of, columns
from rollkeep.operators.downsample import readings
from rollkeep.operators.groups import group_offsets, map_groups
from rollkeep.scratch import broadcast_if_small, materialize, materialized
from rollkeep.session import union_all

# Distances within this margin are treated as equal, so floating-point error never decides which points are kept.
_EPSILON = 1e-9
_POINTS_PER_RUN = 256
# Number of points a task buffers before simplifying the curves that are complete.
_INPUT_BUFFER_ROWS = 2**16


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the inclusive ranges ``first`` to ``last``, and the index of its range."""
    sizes = last - first + 1
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_ids)) + (first - (np.cumsum(sizes) - sizes))[range_ids],
        range_ids,
    )


def _grouped_argmax(
    values: np.ndarray, group_ids: np.ndarray, epsilon: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's maximum, and the index of its first value within ``epsilon`` of that maximum."""
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    maxima = np.maximum.reduceat(values, starts)
    tied_indices = np.flatnonzero(~(values < maxima[group_ids] - epsilon))
    return maxima, tied_indices[np.searchsorted(tied_indices, starts)]


def _find_farthest_points(
    times: np.ndarray,
    values: np.ndarray,
    extrema: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance and position of the point farthest from each segment's line.

    On a noisy curve each split removes only a few points, so rescanning them all would take quadratic
    time. ``extrema`` indexes the minimum and maximum of each short run, which allows most runs to be pruned.
    """
    slope = (values[right] - values[left]) / (times[right] - times[left])

    def interpolate(positions: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        return values[left][segment_ids] + slope[segment_ids] * (
            times[positions] - times[left][segment_ids]
        )

    runs, segment_ids = _expand_ranges(
        (left + 1) // _POINTS_PER_RUN, (right - 1) // _POINTS_PER_RUN
    )
    run_bounds = np.clip(
        [runs * _POINTS_PER_RUN, (runs + 1) * _POINTS_PER_RUN - 1],
        left[segment_ids] + 1,
        right[segment_ids] - 1,
    )
    (run_min, run_max), line_values = values[extrema[:, runs]], interpolate(
        run_bounds, segment_ids
    )
    upper_bound = np.maximum(
        run_max - line_values.min(axis=0), line_values.max(axis=0) - run_min
    )
    probes = np.clip(extrema[:, runs], *run_bounds)
    lower_bound, best_run_index = _grouped_argmax(
        np.abs(values[probes] - interpolate(probes, segment_ids)).max(axis=0),
        segment_ids,
        0,
    )
    may_tie = ~(upper_bound < lower_bound[segment_ids] - _EPSILON) & (
        runs <= runs[best_run_index][segment_ids]
    )
    needs_scan = (upper_bound > lower_bound[segment_ids]) | may_tie

    positions, run_indices = _expand_ranges(*run_bounds[:, needs_scan])
    segment_ids = segment_ids[needs_scan][run_indices]
    distance, index = _grouped_argmax(
        np.abs(values[positions] - interpolate(positions, segment_ids)),
        segment_ids,
        _EPSILON,
    )
    return distance, positions[index]


def _get_coordinates(points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return points["_micros"].to_numpy(), points["value"].to_numpy().astype(float)


def _split_segments(
    points: pa.Table, edges: np.ndarray, in_full_block: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split the segments delimited by ``edges`` in vectorized steps, only at points flagged ``in_full_block``.

    Returns the indices of the split points, and of the left, right and farthest point of each deferred segment.
    """
    times, values = _get_coordinates(points)
    run_values = np.pad(values, (0, -len(values) % _POINTS_PER_RUN), "edge").reshape(
        -1, _POINTS_PER_RUN
    )
    extrema = np.array(
        [run_values.argmin(axis=1), run_values.argmax(axis=1)]
    ) + np.arange(0, len(values), _POINTS_PER_RUN)
    left, right = edges[:-1], edges[1:] - 1
    kept_indices = [edges[:0]]
    deferred = [np.empty((3, 0), int)]
    while (has_interior := right > left + 1).any():
        left = left[has_interior]
        right = right[has_interior]
        distance, farthest = _find_farthest_points(times, values, extrema, left, right)
        exceeds_tolerance = distance > tolerance + _EPSILON
        deferred.append(
            np.stack([left, right, farthest])[
                :, exceeds_tolerance & ~in_full_block[farthest]
            ]
        )
        should_split = exceeds_tolerance & in_full_block[farthest]
        kept_indices.append(pivots := farthest[should_split])
        left = np.concatenate([left[should_split], pivots])
        right = np.concatenate([pivots, right[should_split]])
    return np.concatenate(kept_indices), np.concatenate(deferred, axis=1)


def _on_hull(times: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Flag convex hull vertices by adding the farthest point outside each edge until none remain (Quickhull)."""
    is_vertex = np.zeros(len(times), bool)
    for heights in (values, -values):
        vertices = np.unique([0, len(times) - 1])
        candidates = np.arange(len(times))
        while len(candidates):
            residuals = heights[candidates] - np.interp(
                times[candidates], times[vertices], heights[vertices]
            )
            candidates = candidates[residuals > 0]
            residuals = residuals[residuals > 0]
            _, edge_ids = np.unique(
                vertices.searchsorted(candidates), return_inverse=True
            )
            vertices = np.union1d(
                vertices, candidates[_grouped_argmax(residuals, edge_ids, 0)[1]]
            )
        is_vertex[vertices] = True
    return is_vertex


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            points = pa.Table.from_batches(buffer)
            yield points[:size]
            buffer = points[size:].to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _simplify_complete_curves(
    points: pa.Table, edges: np.ndarray, tolerance: float
) -> pa.Table:
    """Simplify the complete curves delimited by ``edges`` and return the kept points."""
    pivots, _ = _split_segments(points, edges, np.ones(len(points), bool), tolerance)
    simplified = points.take(
        np.unique(np.concatenate([pivots, edges[:-1], edges[1:] - 1]))
    )
    null_block_ids = pa.nulls(len(simplified), pa.int64())
    null_hull_flags = pa.nulls(len(simplified), pa.bool_())
    return simplified.append_column("_block", null_block_ids).append_column(
        "_on_hull", null_hull_flags
    )


def _build_deferred_blocks(points: pa.Table, size: int) -> Iterator[pa.Table]:
    """Split part of one curve into blocks, adding ``_block`` (the block's first timestamp) and an ``_on_hull`` flag."""
    for start in range(0, len(points), size):
        times, values = _get_coordinates(block := points[start : start + size])
        block_ids = np.full(len(block), times[0])
        hull_flags = _on_hull(times, values)
        yield block.append_column("_block", [block_ids]).append_column(
            "_on_hull", [hull_flags]
        )


def _run_first_pass(
    batches: Iterator[pa.RecordBatch],
    curve_keys: Sequence[str],
    tolerance: float,
    block_points: int,
) -> Iterator[pa.Table]:
    """Simplify short curves on arrival. Defer long ones, and the partition's first and last, which may be partial."""
    buffer, may_be_continuation = [], True
    for batch in _rebatch(batches, min(_INPUT_BUFFER_ROWS, block_points)):
        points = pa.concat_tables([*buffer, batch])
        starts = group_offsets(points, curve_keys)[:-1]
        if may_be_continuation and len(starts) > 1:
            starts, may_be_continuation = starts[1:], False
            yield from _build_deferred_blocks(points[: starts[0]], block_points)
        if len(starts) > 1:
            yield _simplify_complete_curves(points, starts, tolerance)
        last_curve = points[starts[-1] :]
        if len(last_curve) > block_points:
            yield from _build_deferred_blocks(last_curve[:block_points], block_points)
            last_curve = last_curve[block_points:]
            may_be_continuation = True
        buffer = [last_curve]
    for last_curve in buffer:
        yield from _build_deferred_blocks(last_curve, block_points)


def _resolve_segments(
    stretches: pa.Table, edges: np.ndarray, tolerance: float, keep_ends: bool
) -> pa.Table:
    """Return this pass's kept points, plus each deferred segment's first point with its ``_end`` and ``_peak``."""
    pivots, (left, right, farthest) = _split_segments(
        stretches, edges, stretches["_whole"].to_numpy(), tolerance
    )
    kept_indices = (
        np.unique(np.concatenate([pivots, edges[:-1], edges[1:] - 1]))
        if keep_ends
        else pivots
    )
    rows = stretches.drop_columns(["_start", "_whole"]).take(
        np.concatenate([kept_indices, left])
    )
    is_kept = np.arange(len(rows)) < len(kept_indices)
    for name, positions in (("_end", right), ("_peak", farthest)):
        deferred_indices = pa.array(
            np.concatenate([kept_indices, positions]), mask=is_kept
        )
        rows = rows.append_column(name, stretches["_micros"].take(deferred_indices))
    return rows


def _simplify_spanning_curves(
    points: DataFrame, curve_keys: Sequence[str], tolerance: float
) -> Iterator[DataFrame]:
    """Simplify the curves that touch a block boundary, yielding the points kept in each pass."""
    # Wrapping the keys in a struct gives a single null-safe join key.
    join_key = struct(*columns(curve_keys)).alias("_curve")
    point_cols = [*columns(curve_keys), "_micros", "value"]
    full_block_flags = when(col("_on_hull"), lit([True, False])).otherwise(lit([True]))
    candidates = points.select(
        *point_cols, join_key, "_block", explode(full_block_flags).alias("_whole")
    )
    schema = (
        points.select(*point_cols)
        .schema.toNullable()
        .add("_end", "long")
        .add("_peak", "long")
    )
    with materialized(
        points.groupBy(join_key, "_block").agg(F.max("_micros").alias("_last")),
        "blocks",
    ) as blocks:
        bounds = {
            "_start": F.min("_block"),
            "_end": F.max("_last"),
            "_peak": F.max("_last"),
        }
        segments = curves = blocks.groupBy("_curve").agg(
            *(bound.alias(name) for name, bound in bounds.items())
        )
        while segments is curves or not segments.isEmpty():
            spanned_blocks = segments.join(blocks, "_curve").where(
                "_block <= _end AND _last >= _start"
            )
            needs_full_block = any_of(
                col(name).between(col("_block"), col("_last")) for name in bounds
            )
            with materialized(
                spanned_blocks.withColumn("_whole", needs_full_block), "stretches"
            ) as required_blocks:
                joined = candidates.join(
                    broadcast_if_small(required_blocks), ["_curve", "_block", "_whole"]
                )
                segment_points = joined.where("_micros BETWEEN _start AND _end").select(
                    *point_cols, "_start", "_whole"
                )
                resolve = partial(
                    _resolve_segments, tolerance=tolerance, keep_ends=segments is curves
                )
                resolved = materialize(
                    map_groups(
                        segment_points,
                        [*curve_keys, "_start"],
                        ["_micros"],
                        resolve,
                        schema,
                    ),
                    "kept-points",
                )
            yield resolved.where(isnull("_end"))
            deferred = resolved.where(isnotnull("_end"))
            segments = deferred.select(
                join_key, col("_micros").alias("_start"), "_end", "_peak"
            )


def simplify(
    samples: DataFrame,
    keys: Sequence[str],
    tolerance: float,
    block_points: int = 1_000_000,
) -> DataFrame:
    """Return the points that linearly approximate a gauge to within ``tolerance``, per series and day.

    Duplicate timestamps are reduced to their maximum value, and distance ties resolve to the earliest point.
    A task loads at most three blocks of ``block_points`` plus the hulls in between. Block size never affects the result.
    """
    if block_points < 1:
        raise ValueError("a block must hold at least one point")
    curve_keys = [*keys, "_day"]
    deduplicated = readings(samples.withColumn("time", event_time(samples)), keys)
    day = bin_start(deduplicated, DAY).alias("_day")
    time = epoch_micros(col("time")).alias("_micros")
    points = deduplicated.select(*columns(keys), day, time, "value").orderBy(
        *columns(curve_keys), "_micros"
    )

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _run_first_pass(batches, curve_keys, tolerance, block_points):
            yield from table.to_batches()

    schema = points.schema.toNullable().add("_block", "long").add("_on_hull", "boolean")
    first_pass_points = materialize(
        points.mapInArrow(simplify_partition, schema), "curve-blocks"
    )
    spanning_results = _simplify_spanning_curves(
        first_pass_points.where(isnotnull("_block")), curve_keys, tolerance
    )
    simplified = union_all(
        [first_pass_points.where(isnull("_block")), *spanning_results]
    )
    return simplified.select(
        *columns(keys), from_epoch_micros(col("_micros")).alias("time"), "value"
    )
