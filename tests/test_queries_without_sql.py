"""Test queries with no single expected SQL result against brute-force references and documented error bounds."""

import bisect
import math
from collections import Counter
from datetime import datetime
from os.path import getsize

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollkeep.queries import (
    audits,
    expected_sql,
    insights,
    rollups,
    runs,
    samples,
    storage,
)
from rollkeep.queries.telemetry import HOST_MEASUREMENTS, RAW_MEASUREMENTS
from tests.brute_force import (
    find_best_clustering_cost,
    group_rows,
    reference_simplify,
    reference_thin,
)
from tests.helpers import assert_same_rows, collect_rows

CUTOFF = datetime(2024, 1, 2)
FAILING_MEASUREMENTS = {
    "Downsampled_trial",
    "Win_Proc_Legacy",
    "print queue.v2",
    "site_probe",
}
BACKED_UP_MEASUREMENTS = sorted(set(HOST_MEASUREMENTS) - {"win_process"})


def raw(bucket_path, table):
    return collect_rows(pq.read_table(f"{bucket_path}/{table}.parquet"))


def read_recent_rows(bucket_path, table):
    return [row for row in reference_thin(raw(bucket_path, table)) if row[0] > CUTOFF]


def is_finite(value):
    return value is not None and math.isfinite(value)


def read_user_time_rows(bucket_path):
    return [
        row
        for row in raw(bucket_path, "win_cpu")
        if row[1] is not None and is_finite(row[3])
    ]


def group_by_host_and_bin(rows):
    return group_rows(
        rows,
        lambda row: (
            row[1],
            row[0].replace(minute=row[0].minute // 10 * 10, second=0, microsecond=0),
        ),
    )


def finite_mean(values):
    values = [value for value in values if is_finite(value)]
    return math.fsum(values) / len(values) if values else None


def is_multiset_subset(rows, superset):
    return not Counter(map(repr, rows)) - Counter(map(repr, superset))


def expected_outcome(bucket_path, table):
    thinned = reference_thin(raw(bucket_path, table))
    retained = read_recent_rows(bucket_path, table)
    if not retained:
        return "empty", len(thinned), 0, 0
    if table in ("win_eventlog", "win_services"):
        return (
            "passthrough",
            len(thinned),
            len(retained),
            len({row[:2] for row in retained}),
        )
    types = pq.read_schema(f"{bucket_path}/{table}.parquet").types
    field_indices = [i for i, dtype in enumerate(types) if i and dtype != pa.string()]
    bins = group_by_host_and_bin(retained).values()
    is_complete = [
        all(
            any(row[i] is not None and row[i] == row[i] for row in rows)
            for i in field_indices
        )
        for rows in bins
    ]
    return "written", len(thinned), len(retained), sum(is_complete)


def test_bucket_run_reports_outcome_for_every_measurement(spark, bucket_path):
    outcomes = {
        row[0]: row[1:] for row in collect_rows(runs.bucket_run(spark, bucket_path))
    }
    assert set(outcomes) == FAILING_MEASUREMENTS | set(BACKED_UP_MEASUREMENTS)
    for name in FAILING_MEASUREMENTS:
        assert (
            outcomes[name][:5] == ("failed", None, None, None, None)
            and outcomes[name][5]
        )
    for name in BACKED_UP_MEASUREMENTS:
        assert outcomes[name][:4] == expected_outcome(bucket_path, name)
        assert outcomes[name][4] > 0 and outcomes[name][5] is None


def test_remote_sync_matches_local_run(spark, sample_bucket):
    outcomes = {
        row[0]: row[1:5]
        for row in collect_rows(runs.remote_bucket_sync(spark, sample_bucket))
    }
    expected = dict.fromkeys(FAILING_MEASUREMENTS, ("failed", None, None, None))
    for name in BACKED_UP_MEASUREMENTS:
        status, *counts, written_count = expected_outcome(sample_bucket, name)
        if status == "passthrough":
            # A row whose fields are all null cannot be serialized as a line protocol point.
            written_count = len(
                {
                    row[:2]
                    for row in read_recent_rows(sample_bucket, name)
                    if set(row[2:]) != {None}
                }
            )
        expected[name] = (status, *counts, written_count)
    assert outcomes == expected


def test_backup_reports_include_size_and_columns(spark, bucket_path):
    reports = runs.bucket_backup_report(spark, bucket_path).collect()
    assert sorted(report.measurement for report in reports) == BACKED_UP_MEASUREMENTS
    for report in reports:
        assert (
            report.report_key
            == f"windows-{report.measurement.replace('_', '-')}-parquet-filesize-report"
        )
        assert (
            report.column_names
            == pq.read_schema(f"{bucket_path}/{report.measurement}.parquet").names
        )
        assert report.thinned_rows == len(
            reference_thin(raw(bucket_path, report.measurement))
        )
        assert report.summary.startswith(f"# {report.measurement}\n")
        assert all(
            text in report.summary
            for text in ("Windows", f"{report.backup_bytes:,}", *report.column_names)
        )


def test_passthrough_keeps_one_input_row_per_host_and_time(spark, bucket_path):
    written = [
        (time, host, *rest)
        for host, time, *rest in collect_rows(
            runs.passthrough_write(spark, bucket_path)
        )
    ]
    candidates = read_recent_rows(bucket_path, "win_services")
    assert sorted(row[:2] for row in written) == sorted({row[:2] for row in candidates})
    assert is_multiset_subset(written, candidates)


def test_inventory_distinguishes_stored_and_dropped_tables(spark, bucket_path):
    tables = {
        row[0]: row[1:]
        for row in collect_rows(samples.bucket_inventory(spark, bucket_path))
    }
    assert {
        name for name, stats in tables.items() if stats[0]
    } == FAILING_MEASUREMENTS | set(BACKED_UP_MEASUREMENTS)
    for name in (*RAW_MEASUREMENTS, "win_cpu_mean_downsampled"):
        path = f"{bucket_path}/{name}.parquet"
        times = pq.read_table(path)["time"].to_pylist()
        assert tables.pop(name)[1:] == (
            getsize(path),
            len(times),
            min(times, default=None),
            max(times, default=None),
        )
    assert {stats[1:] for stats in tables.values()} == {(None, None, None, None)}


def test_columns_are_classified_by_data_type(spark, sample_bucket):
    column_info = {
        row[:2]: row[2:]
        for row in collect_rows(samples.measurement_columns(spark, sample_bucket))
    }
    assert len(column_info) == sum(
        len(pq.read_schema(f"{sample_bucket}/{name}.parquet"))
        for name in RAW_MEASUREMENTS
    )
    assert column_info["win_mem", "time"] == (1, "time", False)
    assert column_info["win_mem", "host"] == (2, "host", False)
    assert column_info["win_mem", "low_memory"] == (7, "boolean", True)
    assert column_info["win_net", "bytes_recv"] == (4, "numeric", True)
    assert column_info["win_pagefile", "Percent_Usage_Peak"] == (4, "numeric", True)
    assert column_info["win_process", "pid"] == (4, "other", False)
    assert column_info["win_services", "responding"] == (5, "boolean", False)
    assert column_info["site_probe", "rtt_ms"] == (4, "numeric", False)


def test_capped_scan_returns_input_rows_up_to_the_cap(spark, bucket_path):
    input_rows = raw(bucket_path, "win_cpu")
    scanned = collect_rows(samples.capped_scan(spark, bucket_path, max_rows=2000))
    assert len(scanned) == min(2000, len(input_rows)) and is_multiset_subset(
        scanned, input_rows
    )


def test_preview_returns_earliest_rows_within_retention(spark, bucket_path):
    preview = collect_rows(samples.preview_earliest_rows(spark, bucket_path))
    candidates = read_recent_rows(bucket_path, "win_cpu")
    assert [row[0] for row in preview] == sorted(row[0] for row in candidates)[:7]
    assert is_multiset_subset(preview, candidates)


def test_minute_peaks_are_sorted_by_time(spark, sample_bucket):
    times = [
        row[0] for row in collect_rows(rollups.cpu_minute_peaks(spark, sample_bucket))
    ]
    assert times == sorted(times)


def test_support_sample_returns_up_to_twenty_rows_per_host(spark, bucket_path):
    rows_by_host = group_rows(
        (row for row in raw(bucket_path, "win_cpu") if row[1] is not None),
        lambda row: row[1],
    )
    sampled_by_host = group_rows(
        collect_rows(samples.support_sample(spark, bucket_path)), lambda row: row[1]
    )
    assert sampled_by_host.keys() == rows_by_host.keys()
    for host, rows in rows_by_host.items():
        assert [row[-1] for row in sampled_by_host[host]] == [len(rows)] * min(
            20, len(rows)
        )
        assert is_multiset_subset([row[:-1] for row in sampled_by_host[host]], rows)


def test_simplified_curves_match_brute_force(spark, bucket_path):
    curves = group_rows(
        read_user_time_rows(bucket_path), lambda row: (*row[1:3], row[0].date())
    )
    expected = []
    for (host, instance, _), rows in curves.items():
        points = sorted(dict(sorted((row[0], row[3]) for row in rows)).items())
        expected += [
            (host, instance, *point) for point in reference_simplify(points, 5)
        ]
    assert_same_rows(samples.error_bounded_simplify(spark, bucket_path), expected)


def test_compaction_counts_duplicates_and_versions(spark, bucket_path):
    duplicate_groups = group_rows(raw(bucket_path, "win_cpu"), repr).values()
    version_counts = Counter(group[0][:3] for group in duplicate_groups)
    expected = [
        (*group[0], len(group), version_counts[group[0][:3]])
        for group in duplicate_groups
    ]
    assert_same_rows(storage.measurement_compaction(spark, bucket_path), expected)


def test_compression_study_measures_full_backups(spark, sample_bucket):
    trials = group_rows(
        storage.backup_compression_study(spark, sample_bucket).collect(),
        lambda row: row.measurement,
    )
    assert sorted(trials) == list(HOST_MEASUREMENTS)
    for name, rows in trials.items():
        sizes = {(row.row_order, row.codec): row.backup_bytes for row in rows}
        assert {row.thinned_rows for row in rows} == {
            len(reference_thin(raw(sample_bucket, name)))
        }
        assert [row.backup_bytes for row in rows if row.smallest] == [
            min(sizes.values())
        ]
        assert sizes["host, time", "gzip"] < sizes["host, time", "uncompressed"]


def test_series_cardinality_estimates_are_within_five_percent(spark, bucket_path):
    rows = raw(bucket_path, "win_process")
    rows_by_day = {**group_rows(rows, lambda row: row[0].date()), None: rows}
    estimates = collect_rows(audits.approx_series_cardinality(spark, bucket_path))
    assert Counter(row[0] for row in estimates) == Counter(list(rows_by_day))
    for day, row_count, estimate in estimates:
        cardinality = len({row[1:4] for row in rows_by_day[day]})
        assert row_count == len(rows_by_day[day]) and abs(
            estimate - cardinality
        ) <= max(2, 0.05 * cardinality)


def test_finds_all_heavy_hitter_processes(spark, bucket_path):
    counts = Counter(
        row[2] for row in raw(bucket_path, "win_process") if row[2] is not None
    )
    total = counts.total()
    heavy_hitters = collect_rows(audits.approx_heavy_processes(spark, bucket_path))
    assert {name for name, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in heavy_hitters
    }
    for name, estimate, total_rows in heavy_hitters:
        assert (
            total_rows == total
            and counts[name] >= 0.008 * total
            and abs(estimate - counts[name]) <= 0.002 * total
        )


def test_approximate_percentiles_are_input_values_within_rank_error(spark, bucket_path):
    rows_by_host_day = group_rows(
        read_user_time_rows(bucket_path), lambda row: (row[1], row[0].date())
    )
    results = collect_rows(rollups.approx_percentile_rollup(spark, bucket_path))
    assert sorted(row[:2] for row in results) == sorted(rows_by_host_day)
    for host, day, count, *percentiles in results:
        values = sorted(row[3] for row in rows_by_host_day[host, day])
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = range(
                bisect.bisect_left(values, value) + 1,
                bisect.bisect_right(values, value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_host_clustering_cost_is_close_to_multi_restart_reference(spark, bucket_path):
    rows_by_host = group_rows(
        (row for row in raw(bucket_path, "win_cpu") if row[1] is not None),
        lambda row: row[1],
    )
    profiles = {
        host: [finite_mean(column) for column in list(zip(*rows))[3:]]
        for host, rows in rows_by_host.items()
    }
    clustered = collect_rows(insights.host_load_clusters(spark, bucket_path))
    assert sorted(row[0] for row in clustered) == sorted(
        host for host in profiles if None not in profiles[host]
    )
    if not clustered:
        return
    hosts, mean_user, labels, distances = zip(*clustered)
    unscaled, labels = np.array([profiles[host] for host in hosts]), np.array(labels)
    scaled = (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0)
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(4)])
    assert mean_user == pytest.approx(unscaled[:, 0])
    assert distances == pytest.approx(
        np.linalg.norm(scaled - centroids[labels], axis=1)
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.square(distances).sum() <= 1.05 * find_best_clustering_cost(scaled, 4)


def test_imputation_covers_held_out_and_incomplete_bins(spark, bucket_path):
    expected = []
    for (host, start), rows in group_by_host_and_bin(
        reference_thin(raw(bucket_path, "win_cpu"))
    ).items():
        actual = finite_mean(row[4] for row in rows)
        if finite_mean(row[3] for row in rows) is not None and (
            start.minute == 30 or actual is None
        ):
            expected.append((host, start, actual))
    imputed = collect_rows(insights.missing_field_imputation(spark, bucket_path))
    assert_same_rows([row[:3] for row in imputed], expected)
    assert all(0 <= row[3] <= 100 for row in imputed)


def test_imputation_outperforms_mean_baseline_on_held_out_bins(spark, sample_bucket):
    bins = group_by_host_and_bin(reference_thin(raw(sample_bucket, "win_cpu")))
    baseline = finite_mean(
        finite_mean(row[4] for row in rows)
        for (_, start), rows in bins.items()
        if start.minute != 30
    )
    imputed = collect_rows(insights.missing_field_imputation(spark, sample_bucket))
    held_out = [row[2:] for row in imputed if row[2] is not None]
    model_error = sum(abs(actual - estimate) for actual, estimate in held_out)
    assert model_error <= 0.4 * sum(abs(actual - baseline) for actual, _ in held_out)
