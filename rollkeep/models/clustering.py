"""K-means clustering of per-series profiles, with results independent of partitioning.

A single k-means run can converge to a poor local optimum, so many restarts run in parallel. Each step of
k-means++ initialization (Arthur and Vassilvitskii, 2007) and of Lloyd's algorithm is one aggregation over all
profiles, grouped by run. Only centres and costs are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    from_json,
    lit,
    ln,
    min_by,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    transform,
    var_pop,
    xxhash64,
    zip_with,
)

from rollkeep.functions.values import column, row_hash, hash_to_uniform
from rollkeep.scratch import materialize

_MAX_ITERATIONS = 50
# A standard deviation below this fraction of the feature's mean is treated as floating-point error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12

Points = list[list[float]]


@dataclass(frozen=True)
class _KMeansRun:
    """A run with no empty clusters: its centres, cluster means and within-cluster sum of squares."""

    centres: Points
    means: Points
    cost: float


def _standardize_features(profiles: DataFrame, features: Sequence[str]) -> Column:
    moments = profiles.agg(
        *(array(avg(column(name)), stddev_pop(column(name))) for name in features)
    ).first()
    scaled = [
        (
            (column(name) - mean) / stddev
            if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE * abs(mean)
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(features, moments)
    ]
    return array(*scaled)


def _squared_distance(centre: Column) -> Column:
    differences = zip_with("_point", centre, lambda x, y: x - y)
    return aggregate(differences, lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest(centres: Column) -> Column:
    """Return the squared distance (``gap``) and ``index`` of the nearest centre, or null if there are no centres."""

    def distance_with_index(centre: Column, index: Column) -> Column:
        return struct(_squared_distance(centre).alias("gap"), index.alias("index"))

    return array_min(transform(centres, distance_with_index))


def _assign_nearest_centres(points: DataFrame, centres: Sequence[Points]) -> DataFrame:
    """Return one row per profile and ``run``, with the ``nearest`` centre in that run."""
    # Use a single JSON literal to avoid one JVM call per coordinate.
    runs = from_json(lit(json.dumps(centres)), "array<array<array<double>>>")
    exploded = points.select("*", posexplode(runs).alias("run", "centres"))
    return exploded.withColumn("nearest", _nearest(col("centres")))


def _init_kmeans_plus_plus(points: DataFrame, k: int, restarts: int) -> list[Points]:
    """Sample each run's centres one at a time, weighting profiles by squared distance to the nearest chosen centre."""
    centres = [[] for _ in range(restarts)]
    for step in range(k):
        weight = coalesce("nearest.gap", lit(1.0))
        sort_key = -ln(hash_to_uniform(xxhash64("identity", "run", lit(step)))) / weight
        sampled = (
            _assign_nearest_centres(points, centres)
            .where(weight > 0)
            .groupBy("run")
            .agg(min_by("_point", sort_key))
        )
        for run, point in sampled.collect():
            centres[run].append(point)
    return centres


def _lloyd_step(points: DataFrame, centres: Sequence[Points]) -> list[_KMeansRun]:
    """Apply one iteration of Lloyd's algorithm to every run, discarding runs with an empty cluster."""
    coordinates = [col("_point")[axis] for axis in range(len(centres[0][0]))]
    clusters = _assign_nearest_centres(points, centres).groupBy("run", "nearest.index")
    cost = count("*") * sum(map(var_pop, coordinates))
    cluster_stats = clusters.agg(
        array(*map(avg, coordinates)).alias("mean"), cost.alias("cost")
    )
    by_run = {
        run: list(rows)
        for run, rows in groupby(sorted(cluster_stats.collect()), lambda row: row.run)
    }
    return [
        _KMeansRun(
            centres[run], [row.mean for row in rows], sum(row.cost for row in rows)
        )
        for run, rows in by_run.items()
        if len(rows) == len(centres[run])
    ]


def _select_best_run(
    points: DataFrame, initial_centres: list[Points], tolerance: float
) -> _KMeansRun:
    """Iterate all runs, pruning the highest-cost third each time, until the best run converges."""
    centres, best = initial_centres, None
    for _ in range(_MAX_ITERATIONS):
        # Round costs so that floating-point summation order does not break ties between runs.
        runs = sorted(
            _lloyd_step(points, centres), key=lambda run: float(f"{run.cost:.9e}")
        )
        if runs and (best is None or runs[0].cost < (1 - tolerance) * best.cost):
            best = runs[0]
        elif len(runs) <= len(initial_centres) // 4 + 2:
            break
        centres = [run.means for run in runs[: len(runs) - len(runs) // 3]]
    return best


def cluster_profiles(
    profiles: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int,
    seed: int = 0,
    restarts: int = 40,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add each profile's ``cluster_id`` and its ``distance`` from the mean of its cluster.

    Features must not be null, and are scaled to mean 0 and standard deviation 1. There are ``k`` clusters
    unless there are fewer distinct profiles. Cluster IDs are ordered by the mean of the first feature.
    """
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    standardized = profiles.withColumn(
        "_point", _standardize_features(profiles, features)
    )
    points = standardized.select("_point", row_hash(keys, seed).alias("identity"))
    best = _select_best_run(
        points, _init_kmeans_plus_plus(points, k, restarts), tolerance
    )
    cluster_ids = np.argsort(np.lexsort(np.transpose(best.means)[::-1]))
    nearest = col("_nearest")
    assigned = standardized.withColumn(
        "_nearest", _nearest(lit(best.centres))["index"]
    ).withColumns(
        {
            "cluster_id": lit(cluster_ids.tolist())[nearest],
            "distance": sqrt(_squared_distance(lit(best.means)[nearest])),
        }
    )
    return assigned.drop("_point", "_nearest")
