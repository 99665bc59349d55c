"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

A node computes its points' distances from a vantage point and splits them at a radius. By the triangle
inequality, two points at most ``reach`` apart have distances that differ by at most ``reach``. So if the
inner child also includes the points up to ``reach`` beyond the radius, every close pair shares at least one
child, and the children can be searched independently.

This overlap compounds with depth, so two trees are built to limit it. Fingerprints within d bits are within
d // 2 on one of their 32-bit halves, and each tree uses one half. For 3 bits, each level then replicates about
14% of the points instead of 30%. If a half cannot separate a node's points, all 64 bits are used.

The trees are built in three stages. Uniformly distributed points have binomial distances from any vantage point,
so the upper levels are split at that known median and traversed in a single pass. Nodes left oversized by skew
are then split at their observed medians, level by level, until each is a shard small enough for one task.
Each task builds the remaining levels locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    bit_count,
    col,
    explode,
    flatten,
    greatest,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from rollkeep.llm.components import connected_components
from rollkeep.scratch import materialize, materialized
from rollkeep.session import union_all

SHARD_SIZE = 20_000
_LEAF_SIZE = 256
_HALVES, _ALL_BITS = (2**32 - 1, -(2**32)), -1
# Split only if the larger child has at most this fraction of the points (in Spark), or the children together
# have at most this fraction of the candidate pairs (within a task).
_MAX_SPLIT_RATIO = 0.9
# A node is keyed by the fingerprint half its tree uses and by its vantage point, a hash of its path from the root.
_NODE_KEYS = ["half", "vantage"]

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _hamming_distance(vantage: Column, mask: Column) -> Column:
    return bit_count(col("fingerprint").bitwiseXOR(vantage).bitwiseAND(mask))


def _build_upper_levels(
    fingerprints: DataFrame, count: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign each point to every node it reaches at the depth where uniform data would fill half a shard."""
    reach = max_distance // 2
    radius = (32 - reach) // 2
    ratio = (
        sum(math.comb(32, distance) for distance in range(radius + reach + 1)) / 2**32
    )
    depth = (
        math.ceil(math.log(min(shard_size / 2 / max(count, 1), 1), ratio))
        if ratio <= _MAX_SPLIT_RATIO
        else 0
    )

    def get_children(vantage: Column) -> Column:
        offset = _hamming_distance(vantage, col("half")) - radius
        branches = {False: offset <= reach, True: offset > 0}
        return array(
            *(
                when(in_child, xxhash64(vantage, lit(outer)))
                for outer, in_child in branches.items()
            )
        )

    def expand_level(nodes: Column, _: Column) -> Column:
        return array_compact(flatten(transform(nodes, get_children)))

    vantages = aggregate(
        array_repeat(lit(0), depth), array(xxhash64("half")), expand_level
    )
    # Repartition first: exploding replicates each point many times, making scan partitions too large for a task.
    repartitioned = fingerprints.repartition(
        int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned.withColumn("half", explode(lit(list(_HALVES)))).withColumn(
        "vantage", explode(vantages)
    )


def _find_best_splits(
    points: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """For each oversized node, find the ``mask``, ``reach`` and ``radius`` that minimize its larger child."""
    masked = points.withColumn("mask", explode(array("half", lit(_ALL_BITS))))
    histogram = masked.groupBy(
        *_NODE_KEYS,
        "mask",
        _hamming_distance(col("vantage"), col("mask")).alias("radius"),
    ).count()
    node_window = Window.partitionBy(*_NODE_KEYS, "mask")

    def cumulative_count(margin: int) -> Column:
        return F.sum("count").over(
            node_window.orderBy("radius").rangeBetween(
                Window.unboundedPreceding, margin
            )
        )

    uses_half = col("mask") == col("half")
    size = F.sum("count").over(node_window)
    inner = when(uses_half, cumulative_count(max_distance // 2)).otherwise(
        cumulative_count(max_distance)
    )
    reach = when(uses_half, max_distance // 2).otherwise(max_distance)
    splits = histogram.withColumns(
        {
            "size": size,
            "larger": greatest(inner, size - cumulative_count(0)),
            "reach": reach,
        }
    )
    eligible = splits.where(
        (col("size") > shard_size) & (col("larger") <= _MAX_SPLIT_RATIO * col("size"))
    )
    best = eligible.groupBy(*_NODE_KEYS).agg(
        F.min(struct("larger", "reach", "mask", "radius")).alias("cut")
    )
    return best.select(*_NODE_KEYS, "cut.mask", "cut.reach", "cut.radius")


def _assign_to_children(points: DataFrame, cuts: DataFrame) -> DataFrame:
    """Assign the points of each split node to its inner child, its outer child, or both."""
    candidates = points.join(cuts, _NODE_KEYS).withColumn(
        "outer", explode(lit([False, True]))
    )
    offset = _hamming_distance(col("vantage"), col("mask")) - col("radius")
    assigned = candidates.where(
        when(col("outer"), offset > 0).otherwise(offset <= col("reach"))
    )
    return assigned.select(
        "fingerprint", "half", xxhash64("vantage", "outer").alias("vantage")
    )


@contextmanager
def shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> Iterator[DataFrame]:
    """Yield the distinct fingerprints, sharded by (``half``, ``vantage``) so that each close pair shares a shard."""
    finished = []
    with ExitStack() as stack:
        distinct = stack.enter_context(
            materialized(
                fingerprints.select("fingerprint").dropna().distinct(), "points"
            )
        )
        points = _build_upper_levels(
            distinct, distinct.count(), max_distance, shard_size
        )
        while True:
            points = stack.enter_context(materialized(points, "tree-level"))
            cuts = stack.enter_context(
                materialized(
                    _find_best_splits(points, max_distance, shard_size), "tree-cuts"
                )
            )
            if cuts.isEmpty():
                break
            finished.append(points.join(cuts, _NODE_KEYS, "left_anti"))
            points = _assign_to_children(points, cuts)
        yield union_all([*finished, points])


def _split_locally(
    points: np.ndarray, vantage: np.int64, reach_by_mask: dict[int, int]
) -> list[np.ndarray]:
    """Return a boolean mask per child for the split with the fewest candidate pairs, or [] if it prunes too few."""
    min_pairs = _MAX_SPLIT_RATIO * len(points) ** 2
    children = []
    for mask, reach in reach_by_mask.items():
        distance = np.bitwise_count(((points ^ vantage) & mask).view(np.uint64))
        cumulative_counts = np.cumsum(np.bincount(distance, minlength=65 + reach))
        pairs = (
            cumulative_counts[reach:] ** 2 + (len(points) - cumulative_counts[:65]) ** 2
        )
        radius = pairs.argmin()
        if pairs[radius] <= min_pairs:
            min_pairs = pairs[radius]
            children = [distance <= radius + reach, distance > radius]
    return children


def _find_close_pairs(points: np.ndarray, half: int, max_distance: int) -> Pairs:
    """Yield the indices of a shard's close pairs, larger index first, in bounded batches. Pairs may repeat."""
    reach_by_mask = {half: max_distance // 2, _ALL_BITS: max_distance}
    rng = np.random.default_rng(0)
    pending = [np.arange(len(points))]
    while pending:
        indices = pending.pop()
        values = points[indices]
        if len(values) > _LEAF_SIZE and (
            children := _split_locally(
                values, rng.integers(-(2**63), 2**63), reach_by_mask
            )
        ):
            pending.extend(indices[child] for child in children)
            continue
        batch_size = max(1, 2**20 // len(values))
        for start in range(0, len(values), batch_size):
            diff_bits = (
                values[start : start + batch_size, None] ^ values[: start + batch_size]
            ).view(np.uint64)
            rows, cols = np.nonzero(np.bitwise_count(diff_bits) <= max_distance)
            below_diagonal = start + rows > cols
            yield indices[start + rows[below_diagonal]], indices[cols[below_diagonal]]


def _spanning_edges(pairs: Pairs, size: int) -> Pairs:
    """Reduce the pairs to a spanning forest using union-find: same components, at most one edge per point."""
    root = np.arange(size)
    for high, low in pairs:
        while (disjoint := root[high] != root[low]).any():
            high = root[high[disjoint]]
            low = root[low[disjoint]]
            np.minimum.at(root, np.maximum(high, low), np.minimum(high, low))
            while (root[root] != root).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(size))
    yield non_roots, root[non_roots]


def _search_shards(
    sharded: DataFrame, max_distance: int, reduce_pairs: Callable[[Pairs, int], Pairs]
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.unique(shard["fingerprint"].to_numpy())
        high, low = zip(
            *reduce_pairs(
                _find_close_pairs(points, shard["half"][0].as_py(), max_distance),
                len(points),
            )
        )
        return pa.table(
            {"high": points[np.concatenate(high)], "low": points[np.concatenate(low)]}
        )

    return sharded.groupBy(*_NODE_KEYS).applyInArrow(
        search_shard, "high long, low long"
    )


def close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``max_distance`` bits once, as ``high`` and ``low``."""
    with shards(fingerprints, max_distance, shard_size) as sharded:
        return materialize(
            _search_shards(sharded, max_distance, lambda pairs, _: pairs).distinct(),
            "close-pairs",
        )


def group_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return the ``connected_components`` of the close pairs. Each shard emits only a spanning forest."""
    with shards(fingerprints, max_distance, shard_size) as sharded:
        return connected_components(
            _search_shards(sharded, max_distance, _spanning_edges)
        )
