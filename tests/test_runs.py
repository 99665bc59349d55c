"""End-to-end tests of runs on small buckets, through the library API and the CLI."""

import json
from datetime import timedelta, timezone
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from rollkeep import (
    Bucket,
    Outputs,
    Policy,
    adopt_rollups,
    back_up_bucket,
    run_bucket,
    run_measurement,
)
from rollkeep.cli import main
from rollkeep.files import escape_path_segment
from rollkeep.operators.downsample import select_gauge
from rollkeep.plans.maintenance import (
    backfill,
    compact_measurement,
    validate_measurement,
    write_tiers,
)
from rollkeep.plans.measurement_run import back_up, get_target_table
from rollkeep.queries.runs import bucket_run_rollups
from rollkeep.sinks.backup import BackupReport, read_backup, write_backup
from rollkeep.sinks.snapshot import read_snapshot
from rollkeep.sources.bucket import measurement_names
from tests.helpers import (
    NOW,
    assert_same_rows,
    at,
    data_files,
    make_df,
    collect_rows,
    settings,
)

GAUGE_SCHEMA = "time timestamp_ntz, host string, v double"
NANOS = 1_704_844_800_000_000_000


def write_parquet_table(folder, name, **columns):
    folder.mkdir(exist_ok=True)
    columns = {"time": [at(0), at(1)], "host": ["a", "a"], **columns}
    pq.write_table(
        pa.table({key: value for key, value in columns.items() if value is not None}),
        folder / name,
    )


@pytest.fixture
def source(spark, tmp_path):
    write_parquet_table(tmp_path / "source", "cpu.parquet", v=[1.0, 3.0])
    return Bucket(spark, str(tmp_path / "source"))


def test_discovery_is_case_sensitive_and_excludes_output_tables(spark):
    names = ["cpu", "cpu", "Downsampled_raw", "cpu_mean_downsampled", "darwin_process"]
    catalog_rows = [("iox", name) for name in names] + [
        ("IOX", "shouted"),
        (None, "loose"),
        ("system", "tables"),
    ]
    catalog_df = make_df(
        spark, "db_schema_name string, table_name string", catalog_rows
    )
    assert measurement_names(catalog_df) == ["Downsampled_raw", "cpu"]
    assert measurement_names(catalog_df, exclude="^Down") == ["cpu", "darwin_process"]


def test_run_reports_status_per_table_and_isolates_failures(source, outputs):
    folder = Path(source.path)
    write_parquet_table(folder, "strings_only.parquet", message=["x", "y"])
    write_parquet_table(folder, "bool_only.parquet", up=[True, False])
    write_parquet_table(folder, "keys_only.parquet")
    write_parquet_table(
        folder, "dead_field.parquet", a=[1.0, 2.0], b=pa.nulls(2, pa.float64())
    )
    write_parquet_table(
        folder, "expired.parquet", time=[at(days=-30), at(days=-31)], v=[1.0, 2.0]
    )
    write_parquet_table(folder, "no_host.parquet", host=None, v=[1.0, 2.0])
    write_parquet_table(
        folder, "text_time.parquet", time=["today", "now"], v=[1.0, 2.0]
    )
    # Simulate a corrupt Parquet file.
    (folder / "corrupt.parquet").write_text("this is no table")
    outcomes = {
        outcome.measurement: outcome for outcome in run_bucket(source, outputs, NOW)
    }
    assert {
        name: (outcome.status, outcome.written_rows)
        for name, outcome in outcomes.items()
    } == {
        "cpu": ("written", 1),
        "strings_only": ("passthrough", 2),
        "bool_only": ("passthrough", 2),
        "keys_only": ("passthrough", 2),
        "dead_field": ("written", 0),
        "expired": ("empty", 0),
        "no_host": ("failed", None),
        "text_time": ("failed", None),
        "corrupt": ("failed", None),
    }
    assert "no column 'host'" in outcomes["no_host"].error
    assert [name for name, outcome in outcomes.items() if outcome.unfinished] == [
        "corrupt"
    ]
    assert read_backup(source.spark, outputs.backup_path("expired")).count() == 2
    written_names = sorted(
        name
        for name, outcome in outcomes.items()
        if outcome.status in ("written", "passthrough")
    )
    assert outputs.target_names() == [
        f"{name}_mean_downsampled" for name in written_names
    ]


def test_unreadable_table_is_not_silently_skipped(source, outputs):
    # Simulate a corrupt Parquet file.
    Path(source.path, "corrupt.parquet").write_text("this is no table")
    with pytest.raises(Exception, match="corrupt"):
        back_up_bucket(source, outputs)
    assert read_backup(source.spark, outputs.backup_path("cpu")).count() == 2
    with pytest.raises(RuntimeError, match="incomplete"):
        bucket_run_rollups(source.spark, source.path)
    assert (
        main(
            [
                "run",
                "--source",
                source.path,
                "--bucket",
                "Lab",
                "--output",
                outputs.targets,
            ]
        )
        == 1
    )


def test_run_handles_nanoseconds_time_zones_unsigned_counters_and_special_characters(
    source, outputs
):
    folder = Path(source.path)
    timestamps_ns = pa.array([NANOS, NANOS + 1], pa.timestamp("ns"))
    write_parquet_table(
        folder,
        "nanos.parquet",
        time=timestamps_ns,
        n=pa.array([1, 2**64 - 1], pa.uint64()),
    )
    write_parquet_table(
        folder,
        "zoned.parquet",
        time=[at(minute).replace(tzinfo=timezone.utc) for minute in (0, 1)],
        v=[1, 2],
    )
    write_parquet_table(
        folder, "Odd name.v2.parquet", **{"a.b": [1.0, 2.0], "c `d`": [3, 4]}
    )
    for _ in range(2):
        run_bucket(source, outputs, NOW, exclude="cpu")
        assert collect_rows(get_target_table("nanos", outputs).read()) == [
            ("a", NANOS, float(2**64))
        ]
        assert collect_rows(get_target_table("zoned", outputs).read()) == [
            ("a", at(), 1.5)
        ]
        special_df = get_target_table("Odd name.v2", outputs).read()
        assert (special_df.columns, collect_rows(special_df)) == (
            ["host", "time", "a.b", "c `d`"],
            [("a", at(), 1.5, 3.5)],
        )


def test_read_merges_schemas_across_files(source):
    folder = Path(source.path, "mem.parquet")
    write_parquet_table(folder, "old.parquet", retired=[1, 2])
    write_parquet_table(folder, "new.parquet", added=[0.5, 0.5])
    assert_same_rows(
        source.read("mem").select("retired", "added"),
        [(1, None), (2, None), (None, 0.5), (None, 0.5)],
    )


def test_later_run_includes_late_arriving_rows_and_preserves_expired_rollups(
    spark, outputs
):
    initial_rows = [(at(days=-7), "a", 1.0), (at(0), "a", 2.0)]
    run_measurement(make_df(spark, GAUGE_SCHEMA, initial_rows), "cpu", outputs, NOW)
    run_measurement(
        make_df(spark, GAUGE_SCHEMA, [initial_rows[1], (at(1), "a", 4.0)]),
        "cpu",
        outputs,
        NOW + timedelta(days=3),
    )
    assert_same_rows(
        get_target_table("cpu", outputs).read(),
        [("a", at(days=-7), 1.0), ("a", at(0), 3.0)],
    )


@pytest.mark.parametrize(("whole_bins", "mean"), [(False, 9.0), (True, 5.0)])
def test_mid_bin_cutoff_overwrites_mean_unless_whole_bins_is_set(
    spark, outputs, whole_bins, mean
):
    samples_df = make_df(spark, GAUGE_SCHEMA, [(at(1), "a", 1.0), (at(9), "a", 9.0)])
    for now in (NOW, at(5, days=29)):
        run_measurement(
            samples_df, "cpu", outputs, now, Policy(whole_bins=whole_bins, backup=False)
        )
    assert collect_rows(get_target_table("cpu", outputs).read()) == [("a", at(), mean)]


def test_restart_with_same_run_id_skips_completed_measurements(source, outputs):
    write_parquet_table(Path(source.path), "mem.parquet", host=None, v=[1.0, 2.0])
    first_run = run_bucket(source, outputs, NOW, run_id="nightly")
    backup_files = data_files(outputs.backup_path("cpu"))
    write_parquet_table(Path(source.path), "mem.parquet", v=[1.0, 2.0])
    second_run = run_bucket(source, outputs, NOW, run_id="nightly")
    assert [outcome.status for outcome in first_run + second_run] == [
        "written",
        "failed",
        "written",
        "written",
    ]
    assert (
        second_run[0] == first_run[0]
        and data_files(outputs.backup_path("cpu")) == backup_files
    )


def test_adopt_rollups_is_idempotent_and_does_not_overwrite_run_results(
    source, outputs
):
    write_parquet_table(
        Path(source.path),
        "cpu_mean_downsampled.parquet",
        time=[at(days=-90), at()],
        v=[7.0, 7.0],
    )
    adopt_rollups(source, outputs)
    run_bucket(source, outputs, NOW)
    adopt_rollups(source, outputs)
    stored_df = get_target_table("cpu", outputs).read().select("time", "v")
    assert_same_rows(stored_df, [(at(days=-90), 7.0), (at(), 2.0)])


def test_backup_is_sorted_and_gzipped_and_reports_actual_size(spark, outputs):
    rows = [
        (at(minute * 7 % 60), f"host-{host * 3 % 10}", 1.0)
        for minute in range(60)
        for host in range(10)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report, _ = back_up(make_df(spark, GAUGE_SCHEMA, rows), "Win_CPU", outputs)
    files = [
        pq.ParquetFile(file) for file in data_files(outputs.backup_path("Win_CPU"))
    ]
    assert len(files) > 1 and {
        file.metadata.row_group(0).column(0).compression for file in files
    } == {"GZIP"}
    assert [row for file in files for row in collect_rows(file.read())] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )
    assert report.backup_bytes == sum(
        file.stat().st_size for file in data_files(outputs.backups)
    )
    assert report.thinned_rows == len(rows)
    assert (
        Path(
            outputs.reports, "Lab", "lab-win-cpu-parquet-filesize-report.md"
        ).read_text()
        == report.summary
    )


def test_report_key_preserves_underscores_in_bucket_name():
    report = BackupReport("My_Lab", "Win_CPU", ["time"], 1, 1234567)
    assert (
        report.key == "my_lab-win-cpu-parquet-filesize-report"
        and "1,234,567 bytes" in report.summary
    )


def test_backup_is_replaced_only_on_successful_write(spark, tmp_path):
    path = str(tmp_path)
    old_rows = [(at(), "old", 1.0)]
    new_rows = [(at(), "new", 2.0)]
    (tmp_path / "notes.txt").write_text("keep")
    write_backup(make_df(spark, GAUGE_SCHEMA, old_rows), path)
    failing_df = (
        make_df(spark, GAUGE_SCHEMA, new_rows)
        .repartition(2)
        .withColumn("v", raise_error("made to fail").cast("double"))
    )
    with pytest.raises(Exception, match="made to fail"):
        write_backup(failing_df, path)
    assert collect_rows(read_backup(spark, path)) == old_rows
    for rows in (new_rows, []):
        write_backup(make_df(spark, GAUGE_SCHEMA, rows), path)
        assert collect_rows(read_backup(spark, path)) == rows
    assert (tmp_path / "notes.txt").exists()


def test_buckets_under_same_root_have_separate_output_paths(spark, tmp_path):
    east, west = (
        Outputs.under(spark, name, str(tmp_path)) for name in ("east", "west")
    )
    assert (
        east.backup_path("cpu") != west.backup_path("cpu")
        and east.target("cpu").path != west.target("cpu").path
    )


@pytest.mark.parametrize(
    "name", ["..", "../up", "/root", "a*", "_hidden", "50%2F", "k=v", "c:\\x"]
)
def test_escape_path_segment_prevents_path_traversal_and_hidden_directories(name):
    escaped = escape_path_segment(name)
    assert (
        not set(escaped) & set("/\\*=:")
        and escaped[0] not in "._"
        and unquote(escaped) == name
    )


def test_backfill_inserts_only_missing_whole_bins_and_is_idempotent(spark, outputs):
    target = get_target_table("cpu", outputs)
    target.create(
        make_df(
            spark, "host string, time timestamp_ntz, v double", [("a", at(0), None)]
        )
    )
    backup_df = make_df(
        spark, GAUGE_SCHEMA, [(at(minute), "a", 1.0) for minute in (0, 10, 20)]
    )
    assert collect_rows(backfill(backup_df, target, until=at(25))) == [
        ("a", at(10), 1.0)
    ]
    assert collect_rows(backfill(backup_df, target, until=at(25))) == []
    assert_same_rows(target.read(), [("a", at(0), None), ("a", at(10), 1.0)])


def test_tiers_weight_samples_equally_and_are_overwritten_on_rerun(spark, outputs):
    samples = [(at(0), "a", 1.0), (at(1), "a", 1.0), (at(10), "a", 7.0)]
    for rows in (samples[:1], samples):
        tiers = write_tiers(
            select_gauge(make_df(spark, GAUGE_SCHEMA, rows), "v"),
            "cpu",
            outputs,
            widths=("10min", "1h"),
        )
    assert outputs.target_names() == ["cpu_10min_downsampled", "cpu_1h_downsampled"]
    assert collect_rows(tiers["1h"].read()) == [("a", at(), 3, 9.0, 3.0, 1.0, 7.0)]
    with pytest.raises(ValueError, match="multiple"):
        write_tiers(
            select_gauge(make_df(spark, GAUGE_SCHEMA, samples), "v"),
            "cpu",
            outputs,
            widths=("10min", "15min"),
        )


def test_compacted_table_is_sorted_by_host_and_time(spark, tmp_path):
    rows = [
        (at(1), "b", 1.0),
        (at(0), "b", 2.0),
        (at(2), "a", 3.0),
        (at(1), "b", 1.0),
        (at(3), None, 4.0),
    ]
    compact_measurement(
        make_df(spark, GAUGE_SCHEMA, rows), str(tmp_path), tags=["host"]
    )
    stored_rows = [
        row
        for file in data_files(tmp_path)
        for row in collect_rows(pq.ParquetFile(file).read())
    ]
    assert stored_rows == [
        (*rows[4], 1, 1),
        (*rows[2], 1, 1),
        (*rows[1], 1, 1),
        (*rows[0], 2, 1),
    ]


def test_validation_splits_input_into_clean_and_quarantined_rows(spark, tmp_path):
    rows = [
        (at(), "a", 1.0),
        (at(), "a", 1.0),
        (at(), " ", 0.0),
        (at(), "", 1.0),
        (at(), "a", 1.5),
        (at(), "a", None),
    ]
    paths = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    clean, quarantine = validate_measurement(
        make_df(spark, GAUGE_SCHEMA, rows), *paths, NOW, {"v": (0, 1)}
    )
    assert_same_rows(clean.read(), rows[:3])
    reasons = ("no_host", "out_of_range", "no_values")
    assert_same_rows(
        quarantine.read(), [(*row, reason) for row, reason in zip(rows[3:], reasons)]
    )


def test_cli_runs_verifies_backfills_and_exports(source, tmp_path, capsys):
    def run_cli(*args):
        exit_code = main(
            [
                *args,
                "--bucket",
                "Lab",
                "--output",
                str(tmp_path / "out"),
                "--now",
                "2024-01-31",
            ]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    write_parquet_table(
        Path(source.path), "cpu.parquet", time=[at(days=-60), at()], v=[1.0, 3.0]
    )
    write_parquet_table(Path(source.path), "no_host.parquet", host=None)
    exit_code, outcomes = run_cli("run", "--source", source.path, "--strict")
    assert (exit_code, [outcome["status"] for outcome in outcomes]) == (
        1,
        ["written", "failed"],
    )
    assert [
        report["thinned_rows"]
        for report in run_cli("backup", "--source", source.path)[1]
    ] == [2]
    verify_args = (
        "verify",
        "--source",
        source.path,
        "--measurement",
        "cpu",
        "--to",
        str(tmp_path / "damage"),
    )
    assert run_cli(*verify_args)[0] == 0
    write_parquet_table(
        Path(source.path), "cpu.parquet", time=[at(days=-60), at()], v=[1.0, 4.0]
    )
    assert run_cli(*verify_args)[1][0]["damaged_series_days"] == 1
    assert run_cli("backfill", "--measurement", "cpu") == (
        0,
        [{"measurement": "cpu", "inserted_rows": 1}],
    )
    run_cli("export", "--measurement", "cpu", "--to", str(tmp_path / "export"))
    exported = "".join(file.read_text() for file in data_files(tmp_path / "export"))
    assert exported == f"cpu_mean_downsampled,host=a v=3.0 {NANOS}\n"
    with pytest.raises(SystemExit):
        run_cli("run", "--source", source.path, "--width", "7min")


def test_cli_saves_builtin_query_result_as_of_given_time(
    spark, sample_bucket, tmp_path
):
    main(
        [
            "query",
            "gap_filled_rollup",
            "--source",
            sample_bucket,
            "--to",
            str(tmp_path),
            "--now",
            "2024-02-08",
        ]
    )
    assert (
        at()
        <= read_snapshot(spark, str(tmp_path)).agg(F.min("time")).first()[0]
        < at(days=2)
    )
