"""Tests that operators which partition a series or group match a single pass over the full input."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pytest

from rollkeep.operators.deadband import deadband
from rollkeep.operators.ranking import exact_percentile, sample_per_series
from rollkeep.operators.sequences import time_weighted_mean, unchanged_runs
from rollkeep.operators.simplify import _run_first_pass, simplify
from rollkeep.operators.sketches import find_heavy_hitters, series_cardinality
from tests.brute_force import reference_deadband, reference_simplify
from tests.helpers import assert_same_rows, at, make_df, collect_rows, settings

HOST_KEYS = ["host"]
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def random_timestamps(rng, count, gap_seconds):
    return [
        at(seconds=offset) for offset in accumulate(rng.choices(gap_seconds, k=count))
    ]


def make_series_df(spark, series, value_type):
    rows = [(host, *point) for host, points in series.items() for point in points]
    return make_df(spark, f"host string, time timestamp_ntz, value {value_type}", rows)


@pytest.mark.parametrize(
    ("hours", "slice_length"),
    [(1, "1day"), (1, "1h"), (1, "90min"), (7, "1day"), (48, "1day")],
)
def test_deadband_propagates_anchor_across_slices(spark, hours, slice_length):
    rng = random.Random(1)
    heartbeat = timedelta(hours=hours)
    series = {
        "flat": [(time, 5) for time in random_timestamps(rng, 3000, [419, 421])],
        "drifting": list(zip(random_timestamps(rng, 3000, [300]), range(0, 21_000, 7))),
        "wandering": list(
            zip(
                random_timestamps(rng, 3000, [1, 60, 900]),
                accumulate(rng.choices(range(-20, 21), k=3000)),
            )
        ),
        "sporadic": [
            (time, rng.randrange(130))
            for time in random_timestamps(rng, 500, [600, 3599, 3600, 86_400, 200_000])
        ],
        None: [
            (at(-1), -(2**63)),
            (at(0), 2**63 - 1),
            (at(1), 2**63 - 64),
            (at(2), 2**63 - 65),
        ],
        "single": [(at(-1), 0)],
    }
    expected = [
        (host, *point)
        for host, points in series.items()
        for point in reference_deadband(points, 64, heartbeat)
    ]
    with settings(spark, SMALL_BATCH_SETTINGS):
        filtered_df = deadband(
            make_series_df(spark, series, "bigint"),
            HOST_KEYS,
            64,
            heartbeat,
            slice_length,
        )
        assert_same_rows(filtered_df, expected)
        assert_same_rows(
            deadband(filtered_df.drop("reason"), HOST_KEYS, 64, heartbeat), expected
        )


@pytest.mark.parametrize("block_points", [60, 150, 10_000])
def test_simplify_is_independent_of_block_size(spark, block_points):
    rng = random.Random(2)
    series = {
        None: list(
            zip(
                random_timestamps(rng, 400, [1, 30]),
                accumulate(rng.gauss(0, 3) for _ in range(400)),
            )
        ),
        "straight": [(at(step), step / 3) for step in range(400)],
        "plateau": [(at(step), 50.0 * (130 <= step < 260)) for step in range(400)],
        "on the tolerance": [(at(0), 0.1), (at(1), 5.2), (at(2), 0.3)],
        "single": [(at(), 1.0)],
    }
    expected = [
        (host, *point)
        for host, points in series.items()
        for point in reference_simplify(points, 5)
    ]
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert_same_rows(
            simplify(
                make_series_df(spark, series, "double"), HOST_KEYS, 5, block_points
            ),
            expected,
        )


def test_first_pass_emits_short_series_without_buffering_full_block():
    consumed_hosts = []

    def generate_batches():
        for host in range(300):
            consumed_hosts.append(host)
            yield pa.record_batch(
                {"host": [host] * 1000, "_micros": range(1000), "value": [0.0] * 1000}
            )

    emitted_counts = Counter()
    for batch in _run_first_pass(
        generate_batches(), HOST_KEYS, 5, block_points=1_000_000
    ):
        assert len(consumed_hosts) - len(emitted_counts) < 70
        emitted_counts.update(batch["host"].to_pylist())
    assert emitted_counts == {
        host: 1000 if host in (0, 299) else 2 for host in range(300)
    }


def test_simplify_job_count_scales_with_blocks_not_retained_points(spark):
    def count_spark_jobs(length):
        points = [(at(seconds=step), 20.0 * (step % 2)) for step in range(length)]
        job_group = f"zigzag-{length}"
        spark.sparkContext.setJobGroup(job_group, "")
        simplified_df = simplify(
            make_series_df(spark, {"a": points}, "double"), HOST_KEYS, 5, length // 4
        )
        assert_same_rows(simplified_df.drop("host"), reference_simplify(points, 5))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_spark_jobs(2000) <= count_spark_jobs(60) + 2


def test_simplify_resolves_tie_just_inside_convex_hull_to_earlier_point(spark):
    points = [
        (at(step), {48: 30 - 5e-10, 49: 30 - 9e-10, 50: 30.0}.get(step, 0.0))
        for step in range(100)
    ]
    points[47] = (at(47), 30 - 1.5e-9)
    simplified_df = simplify(
        make_series_df(spark, {"a": points}, "double"), HOST_KEYS, 5, 20
    )
    assert_same_rows(simplified_df.drop("host"), reference_simplify(points, 5))


def test_simplify_matches_reference_on_long_noisy_series_with_ties(spark):
    rng = random.Random(6)
    value_generators = {
        "saturating": lambda: min(max(rng.gauss(50, 25), 0.0), 100.0),
        "coarse": lambda: rng.choice([0.0, 5.0, 5.0, 10.0]),
        "rare spikes": lambda: 100.0 * (rng.random() < 0.002) + rng.random() * 1e-10,
    }
    series = {
        name: [(at(seconds=step), generate()) for step in range(4000)]
        for name, generate in value_generators.items()
    }
    expected = [
        (host, *point)
        for host, points in series.items()
        for point in reference_simplify(points, 5)
    ]
    assert_same_rows(
        simplify(make_series_df(spark, series, "double"), HOST_KEYS, 5), expected
    )


@pytest.mark.parametrize("chunk", ["1min", "1h", "1day"])
def test_unchanged_runs_are_independent_of_chunk_size(spark, chunk):
    rng = random.Random(3)
    states = [
        state
        for _ in range(300)
        for state in rng.choice("ab") * rng.choice([1, 1, 2, 40])
    ]
    points = list(zip(random_timestamps(rng, len(states), [5, 20, 700]), states))
    runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
    starts = [run[0][0] for run in runs] + [None]
    expected = [
        ("a", run[0][1], start, run[-1][0], end, len(run))
        for run, (start, end) in zip(runs, pairwise(starts))
    ]
    assert_same_rows(
        unchanged_runs(
            make_series_df(spark, {"a": points}, "string"), HOST_KEYS, chunk
        ),
        expected,
    )


@pytest.mark.parametrize("hold_minutes", [3, 10, 35])
def test_time_weighted_mean_matches_per_minute_resampling(spark, hold_minutes):
    rng = random.Random(4)
    points = [
        (minute, rng.randrange(100))
        for minute in accumulate(rng.choices([1, 2, 9, 10, 50], k=200))
    ]
    forward_filled = {
        start + offset: value
        for start, value in points
        for offset in range(hold_minutes)
    }
    minutes_by_bin = groupby(sorted(forward_filled), lambda minute: minute // 10)
    bins = {
        index: [forward_filled[minute] for minute in minutes]
        for index, minutes in minutes_by_bin
    }
    expected = [
        ("a", at(index * 10), len(values) * 60_000_000, sum(values) / len(values))
        for index, values in bins.items()
    ]
    readings = make_series_df(
        spark, {"a": [(at(minute), value) for minute, value in points]}, "bigint"
    )
    assert_same_rows(
        time_weighted_mean(
            readings, HOST_KEYS, max_hold=timedelta(minutes=hold_minutes)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("percent", "accuracy"), [(95, 10_000), (95, 200), (50, 50), (1, 100), (100, 100)]
)
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, percent, accuracy):
    rng = random.Random(5)
    groups = {
        str(size): [rng.random() for _ in range(size)]
        for size in [*range(1, 130), 999, 1000, 60_000]
    }
    groups[None] = [float(rng.random() < 0.05) for _ in range(5000)]
    df = make_df(
        spark,
        "host string, value double",
        [(host, value) for host in groups for value in groups[host]],
    )
    expected = [
        (host, len(values), sorted(values)[(percent * len(values) + 99) // 100 - 1])
        for host, values in groups.items()
    ]
    assert_same_rows(
        exact_percentile(df.repartition(40), HOST_KEYS, percent, accuracy), expected
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    values = [0] * 20 + [1] * 10 + list(range(2, 12))
    df = make_df(
        spark,
        "host string, value int",
        [(str(host), value) for host in range(1000) for value in values],
    )
    sampled_rows = collect_rows(sample_per_series(df, HOST_KEYS, size=4, seed=1))
    counts = Counter(value for _, value, _ in sampled_rows)
    for value, frequency in Counter(values).items():
        assert abs(counts[value] - 100 * frequency) < 4 * (100 * frequency) ** 0.5
    # If duplicates were not sampled independently, far more than 5% of the hosts would have no zero.
    assert 920 < len({host for host, value, _ in sampled_rows if value == 0}) < 975
    assert_same_rows(
        sample_per_series(
            df.orderBy("value").repartition(7), HOST_KEYS, size=4, seed=1
        ),
        sampled_rows,
    )
    assert sorted(
        collect_rows(sample_per_series(df, HOST_KEYS, size=4, seed=2))
    ) != sorted(sampled_rows)


def test_sketches_meet_error_bounds_when_cardinality_exceeds_capacity(spark):
    name_expr = "if(id % 100 = 0, 'heavy', if(id % 3 = 0, 'hot', if(id % 80 = 1, 'light', string(id))))"
    df = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-10' AS time", f"{name_expr} AS name"
    )
    exact_counts = dict(collect_rows(df.groupBy("name").count()))
    estimates = {
        name: estimate
        for name, estimate, _ in collect_rows(find_heavy_hitters(df, "name"))
    }
    assert estimates == {
        name: pytest.approx(exact_counts[name], abs=150) for name in ("heavy", "hot")
    }
    assert [row[2] for row in collect_rows(series_cardinality(df, ["name"]))] == [
        pytest.approx(len(exact_counts), rel=0.03)
    ] * 2


def test_series_cardinality_distinguishes_null_tags_by_position(spark):
    df = make_df(
        spark,
        "time timestamp_ntz, one string, two string",
        [(at(), "x", None), (at(), None, "x")],
    )
    assert {row[2] for row in collect_rows(series_cardinality(df, ["one", "two"]))} == {
        2
    }
