"""Operator tests on small inputs with hand-computed expected results."""

from datetime import timedelta
from math import inf, nan

from rollkeep.files import Location
from rollkeep.models.anomaly import anomaly_scores, compute_baselines
from rollkeep.operators.alerts import alert_episodes
from rollkeep.operators.audit import audit_row_outcomes, planned_changes, thinning_bias
from rollkeep.operators.context import latest_reading, trailing_summary
from rollkeep.operators.fleet import roll_up_by_tag
from rollkeep.operators.gaps import fill_gaps, rollup_gaps
from rollkeep.operators.identity import name_conflicts, sampling_cadence
from rollkeep.operators.points import arrival_delays, discover_columns, merge_writes
from rollkeep.operators.sequences import counter_increase
from rollkeep.operators.shapes import adaptive_bins, chart_extremes
from rollkeep.plans.incremental import split_into_batches
from rollkeep.sources.write_log import read_points
from tests.helpers import (
    NOW,
    assert_same_rows,
    at,
    make_df,
    nanos,
    collect_rows,
    write_log,
)


def make_gauge_df(spark, **series):
    """Build a gauge DataFrame from a {minute: value} mapping per host."""
    rows = [
        (host, at(minute), value)
        for host, values in series.items()
        for minute, value in values.items()
    ]
    return make_df(spark, "host string, time timestamp_ntz, value double", rows)


def test_counter_increase_spans_bins_and_restarts_from_zero_after_reset(spark):
    counters = make_gauge_df(
        spark, a={0: 100, 5: 130, 10: 150, 15: 20, 40: 5}, lone={0: 9}
    )
    expected = [
        ("a", at(0), 30.0, 1, 0),
        ("a", at(10), 40.0, 2, 1),
        ("a", at(40), 5.0, 1, 1),
    ]
    assert_same_rows(counter_increase(counters, ["host"]), expected)


def test_adaptive_bins_use_widest_bin_within_tolerance(spark):
    df = make_gauge_df(
        spark, calm={0: 10, 900: 30}, wild={0: 0, 1: 50, 10: 5, 11: 7, 60: 90, 400: 1}
    )
    expected = [
        ("calm", 0, 1440, 2, 20.0),
        ("wild", 0, 1, 1, 0.0),
        ("wild", 1, 1, 1, 50.0),
        ("wild", 10, 10, 2, 6.0),
    ]
    expected += [("wild", 60, 60, 1, 90.0), ("wild", 360, 360, 1, 1.0)]
    bins = adaptive_bins(df, 20).drop("min", "max")
    assert_same_rows(
        bins, [(host, at(start), *rest) for host, start, *rest in expected]
    )


def test_chart_extremes_break_ties_by_earliest_time(spark):
    extremes = chart_extremes(
        make_gauge_df(spark, a={1: 5, 2: 9, 3: 1, 4: 9, 5: 1, 6: 4})
    )
    assert collect_rows(extremes) == [
        ("a", at(0), at(1), 5.0, at(6), 4.0, at(3), 1.0, at(2), 9.0)
    ]


def test_fill_gaps_linearly_interpolates_only_short_gaps(spark):
    filled_df = fill_gaps(make_gauge_df(spark, a={0: 0, 30: 9, 70: 1}), max_gap="30min")
    expected = [
        (0, 0.0, False),
        (10, 3.0, True),
        (20, 6.0, True),
        (30, 9.0, False),
        (70, 1.0, False),
    ]
    assert_same_rows(
        filled_df, [("a", at(minute), *rest) for minute, *rest in expected]
    )


def test_rollup_gaps_count_empty_and_incomplete_bins(spark):
    gaps = rollup_gaps(make_gauge_df(spark, a={0: 1, 10: 1, 20: nan, 50: 1, 60: None}))
    assert collect_rows(gaps) == [("a", at(20), at(50), 2, 1)]


def test_planned_changes_cover_every_action_type(spark):
    existing_df = make_gauge_df(spark, a={0: 1, 10: 1, 20: 1, 30: None, 40: inf, 50: 1})
    new_df = make_gauge_df(spark, a={20: 2, 30: 2, 40: inf, 50: 1 + 1e-9, 60: 1})
    actions = "history orphan update update same same insert".split()
    expected = zip(map(at, range(0, 70, 10)), actions, [None, None, 1, 1, 0, 0, None])
    assert_same_rows(
        planned_changes(existing_df, new_df, at(10)).drop("host"), expected
    )


def test_audit_assigns_one_outcome_per_raw_row(spark):
    cutoff = NOW - timedelta(days=29)
    times = [at(0, 1), at(0, 2), at(0, 2), cutoff, cutoff + timedelta(minutes=1)]
    rows = [(None, at()), *(("a", time) for time in times)]
    outcomes = audit_row_outcomes(
        make_df(spark, "host string, time timestamp_ntz", rows), NOW
    )
    assert_same_rows(
        outcomes, [(at().date(), 4, 1, 1, 0, 2), (cutoff.date(), 2, 0, 0, 1, 1)]
    )


def test_thinning_bias_reports_dropped_peak_and_shifted_mean(spark):
    bias = thinning_bias(
        make_gauge_df(spark, a={0: 90, 0.5: 10, 1: 20, 10: 5}), "value"
    )
    assert_same_rows(bias, [("a", 2, 12.5, 25.0, 90.0, 20.0)])


def test_site_and_fleet_rollups_weight_means_by_bin_count(spark):
    means = make_gauge_df(spark, a={0: 1, 10: 3, 1440: 8}, b={0: 6})
    sites = make_df(spark, "host string, site string", [("a", "x")])
    today, tomorrow = at().date(), at(days=1).date()
    expected = [
        ("site_day", "x", today, 1, 2, 2.0, 3.0),
        ("site_day", "x", tomorrow, 1, 1, 8.0, 8.0),
    ]
    expected += [
        ("site_day", None, today, 1, 1, 6.0, 6.0),
        ("site", None, None, 1, 1, 6.0, 6.0),
    ]
    expected += [
        ("site", "x", None, 1, 3, 4.0, 8.0),
        ("fleet", None, None, 2, 4, 4.5, 8.0),
    ]
    assert_same_rows(roll_up_by_tag(means, sites, "site"), expected)


def test_baselines_are_robust_to_outliers_and_require_minimum_bins(spark):
    baselines = compute_baselines(
        make_gauge_df(spark, a=dict(enumerate([1, 2, 3, 4, 5, 900])), new={0: 1})
    )
    assert collect_rows(baselines) == [("a", 3.5, 1.5)]
    scores = anomaly_scores(
        make_gauge_df(spark, a={0: 6.5}, new={0: 1}), baselines
    ).select("host", "score")
    assert_same_rows(scores, [("a", 2 / 1.4826), ("new", None)])


def test_name_conflicts_detect_shared_hostnames_and_case_variants(spark):
    df = make_gauge_df(spark, clone={0: 1, 1: 1}, pc={0: 1}, PC={0: 1}).union(
        make_gauge_df(spark, clone={0: 2}, pc={0: 1})
    )
    expected = [
        ("clone", 2, 1, 2, True, 1),
        ("pc", 1, 0, 1, False, 2),
        ("PC", 1, 0, 1, False, 2),
    ]
    assert_same_rows(name_conflicts(df, "host", []), expected)


def test_sampling_cadence_is_most_frequent_interval(spark):
    df = make_gauge_df(
        spark, a=dict.fromkeys([0, 0.5, 1, 10, 10.5, 20, 24, 300], 1), lone={0: 1}
    )
    assert_same_rows(sampling_cadence(df, []), [("a", 30, 3, 2 / 3)])


def test_counts_points_by_arrival_delay(spark):
    timestamps = [
        "",
        *(f" {nanos(at(-minutes))}" for minutes in (-1, 10, 11, 60, 29 * 1440)),
    ]
    delays = arrival_delays(
        read_points(
            write_log(spark, [(at(), f"m v=1{timestamp}") for timestamp in timestamps])
        )
    )
    assert collect_rows(delays) == [("lab", "m", at().date(), 6, 1, 1, 1, 2, 1, 3600)]


def test_column_type_is_inferred_from_first_write(spark):
    log = write_log(
        spark, [(at(2), "m v=1.5"), (at(1), "m,t=x v=1i"), (at(3), "m v=2,t=true")]
    )
    expected = [
        ("lab", "m", "v", "integer", at(1), 3, 2),
        ("lab", "m", "t", "tag", at(1), 2, 1),
    ]
    assert_same_rows(discover_columns(read_points(log)), expected)


def test_partial_writes_merge_with_last_write_wins_per_field(spark):
    lines = [(at(2), "m,t=x a=3 5"), (at(1), "m,t=x a=1,b=2 5"), (at(2), "m,t=x a=4 5")]
    lines += [(at(3), "m,t=x a=9i 5"), (at(), "m b=7 5")]
    merged_df = merge_writes(read_points(write_log(spark, lines)), ["t"], ["a", "b"])
    assert_same_rows(
        merged_df, [("lab", "x", 5, 4.0, 2.0, 3), ("lab", None, 5, None, 7.0, 1)]
    )


def test_batching_resumes_from_checkpoint_and_replays_unfinished_batches(
    spark, tmp_path
):
    # The fifth write ties with the newest of the first four, and the sixth was received before most of them.
    log = write_log(
        spark, [(at(minute), "m v=1") for minute in (0, 1, 2, 3, 3, 1, 2000)]
    )

    def iter_batches(n_writes, boundaries):
        batches = split_into_batches(
            log.where(f"write_id < {n_writes}"),
            Location(spark, str(tmp_path)),
            map(at, boundaries),
        )
        return (
            (sorted(row.write_id for row in batch_df.collect()), label)
            for batch_df, label in batches
        )

    interrupted_run = iter_batches(4, [2])
    first = next(interrupted_run)
    unfinished = next(interrupted_run)
    assert (first[0], unfinished[0]) == ([0, 1], [2, 3])
    replayed, *rest = iter_batches(7, [99])
    assert replayed == unfinished and [ids for ids, _ in rest] == [[4, 5], [6]]
    assert list(iter_batches(7, [])) == []


def test_trailing_summary_excludes_window_start_and_future_samples(spark):
    readings = make_gauge_df(
        spark, a={5: 90, 6: 1, 10: 2, 15: 6, 16: 80}, b={15: 70}
    ).union(make_gauge_df(spark, a={15: 3}))
    events = make_gauge_df(spark, a={15: 0, 20: 0, 26: 0}, silent={15: 0}).drop("value")
    expected = [
        ("a", at(15), 4, 3.0, 6.0),
        ("a", at(20), 3, 89 / 3, 80.0),
        ("a", at(26), 0, None, None),
    ]
    assert_same_rows(
        trailing_summary(events, readings),
        [*expected, ("silent", at(15), 0, None, None)],
    )


def test_latest_reading_allows_stale_but_not_future_samples(spark):
    readings = make_gauge_df(spark, a={5: 1, 60: 2, 5001: 9}).union(
        make_gauge_df(spark, a={60: 3})
    )
    actual = latest_reading(
        make_gauge_df(spark, a=dict.fromkeys([4, 59, 60, 5000], 0)).drop("value"),
        readings,
    )
    expected = [
        (at(4), None, None),
        (at(59), at(5), 1.0),
        (at(60), at(60), 3.0),
        (at(5000), at(60), 3.0),
    ]
    assert_same_rows(actual.drop("host"), expected)


def test_alert_hysteresis_prevents_flapping(spark):
    means = make_gauge_df(
        spark, a={0: 55, 10: 61, 20: 51, 30: 70, 40: 50, 50: 65, 70: 55, 80: 60 + 1e-10}
    )
    expected = [
        ("a", at(10), at(40), 70.0, "recovered"),
        ("a", at(50), at(60), 65.0, "silent"),
    ]
    assert_same_rows(alert_episodes(means, 60, 50), expected)
