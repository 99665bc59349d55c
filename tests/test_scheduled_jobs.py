"""Tests that scheduled jobs resume from their previous output as the source grows."""

import json
import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from rollkeep import Bucket, Outputs, Table, run_bucket
from rollkeep.cli import main
from rollkeep.plans.erasure import erase_tagged
from rollkeep.plans.incremental import IncrementalArchive
from rollkeep.queries import audits, expected_sql, storage, writes
from rollkeep.sinks.snapshot import read_snapshot
from tests.helpers import (
    NOW,
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    at,
    data_files,
    make_df,
    stopping,
)


def write_first_rows(sample_bucket, folder, table, fraction):
    """Write the first `fraction` of a table's rows to a bucket. Rows are stored in arrival order."""
    rows = pq.read_table(f"{sample_bucket}/{table}.parquet")
    folder.mkdir(exist_ok=True)
    pq.write_table(
        rows.slice(0, round(fraction * len(rows))), folder / f"{table}.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "table", "cut_at"),
    [
        (
            storage.backup_incremental,
            "win_cpu",
            lambda day: datetime(2024, 1, day, 9, 7, 15),
        ),
        (
            writes.late_points_incremental_rollup,
            "write_log",
            lambda day: [datetime(2024, 1, day)],
        ),
    ],
)
def test_incremental_runs_with_changing_boundaries_match_full_load(
    spark, sample_bucket, tmp_path, job, table, cut_at
):
    output = str(tmp_path / "kept")
    for fraction, day in ((0.4, 3), (0.7, 3), (1, 15)):
        job(
            spark,
            write_first_rows(sample_bucket, tmp_path / "source", table, fraction),
            cut_at(day),
            output,
        )
    files = data_files(output)
    result = job(spark, sample_bucket, cut_at(15), output)
    assert_matches_sql(result, sample_bucket, expected_sql()[job.__name__])
    assert data_files(output) == files


def test_archive_adds_late_rows_and_retains_rows_deleted_from_source(spark, tmp_path):
    archive = IncrementalArchive(spark, str(tmp_path))
    ddl = "time timestamp_ntz, host string, v double"
    old = (at(0), "a", 1.0)
    duplicate = (at(5), "a", 2.0)
    future = (at(days=9), "a", 3.0)
    late = (at(3), "a", 4.0)
    archive.catch_up(make_df(spark, ddl, [old, duplicate, duplicate, future]))
    unchanged_file = data_files(tmp_path)[-1]
    archive.catch_up(
        make_df(spark, ddl, [duplicate, duplicate, duplicate, future, late])
    )
    assert_same_rows(
        archive.table.read(), [old, late, duplicate, duplicate, duplicate, future]
    )
    assert unchanged_file.exists()


def test_growing_log_is_ingested_exactly_once(spark, sample_bucket, tmp_path):
    for fraction in (0.5, 1, 1):
        points = writes.point_ingest(
            spark,
            write_first_rows(sample_bucket, tmp_path / "source", "write_log", fraction),
            str(tmp_path),
        )
    assert_matches_sql(points, sample_bucket, expected_sql()["point_ingest"])


def test_later_downsample_runs_preserve_existing_rollups(
    spark, sample_bucket, tmp_path
):
    for days in (0, 10, 100):
        rollups = writes.multi_bucket_downsample(
            spark, sample_bucket, NOW + timedelta(days), str(tmp_path)
        )
    assert_matches_sql(
        rollups, sample_bucket, expected_sql()["multi_bucket_downsample"]
    )


@pytest.mark.parametrize("as_folder", [False, True])
def test_stream_resumes_when_restarted_from_cli(
    spark, sample_bucket, tmp_path, as_folder
):
    rows = pq.read_table(f"{sample_bucket}/win_mem.parquet")
    folder = tmp_path / "source" / "win_mem.parquet"
    folder.mkdir(parents=True)
    source = str(folder.parent) if as_folder else sample_bucket
    result_path = str(tmp_path / "result")
    for index, batch in enumerate((rows[:5000], rows[5000:])):
        pq.write_table(batch, folder / f"{index}.parquet")
        location_args = [
            "--source",
            source,
            "--output",
            str(tmp_path / "kept"),
            "--to",
            result_path,
        ]
        main(["query", "stream_thinned_archive", *location_args])
    assert_matches_sql(
        read_snapshot(spark, result_path),
        sample_bucket,
        expected_sql()["stream_thinned_archive"],
    )


@pytest.mark.parametrize("in_place", [False, True])
def test_dry_run_reports_no_changes_after_run(spark, sample_bucket, tmp_path, in_place):
    source = tmp_path / "source"
    output = str(tmp_path / "kept")
    source.mkdir()
    for table in (
        "bucket_catalog",
        "win_cpu",
        "win_cpu_mean_downsampled",
        "win_services",
    ):
        shutil.copy(f"{sample_bucket}/{table}.parquet", source)
    original_contents = {file: file.read_bytes() for file in source.iterdir()}
    command = [
        "run",
        "--source",
        str(source),
        "--bucket",
        "Windows",
        "--output",
        output,
        "--now",
        "2024-01-31",
    ]
    for _ in range(2):
        assert (
            main([*command, "--no-backup", *["--write-back", str(source)] * in_place])
            == 0
        )
    changes = audits.rollup_dry_run(
        spark, str(source), output=None if in_place else output
    )
    assert {row.action for row in changes.collect()} == {"same", "history", "orphan"}
    catalog_entries = (
        Bucket(spark, str(source))
        .catalog()
        .where("table_name = 'win_services_mean_downsampled'")
    )
    assert (
        catalog_entries.count()
        == in_place
        == (source / "win_services_mean_downsampled.parquet").exists()
    )
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_interrupted_erasure_completes_on_retry_and_reports_leftover_undo_copy(
    spark, tmp_path, capsys
):
    sites = [("gone", "closed"), ("gone", None), ("moved", "closed"), ("moved", "open")]
    sites += [("Gone", "Closed"), (None, "closed")]
    rows = [(at(days=day), host, site, 1.0) for day, (host, site) in enumerate(sites)]
    source = Bucket(spark, str(tmp_path / "source"))
    outputs = Outputs.under(spark, "Lab", str(tmp_path / "kept"))
    samples = make_df(
        spark, "time timestamp_ntz, host string, site string, v double", rows
    )
    Table(spark, source.location("mem").path).create(samples)
    run_bucket(source, outputs, NOW)
    with stopping(Table, "_record"), pytest.raises(Stopped):
        erase_tagged(source, outputs, "mem", "site", "closed")

    def run_erase_command():
        location_args = [
            "--source",
            source.path,
            "--bucket",
            "Lab",
            "--output",
            str(tmp_path / "kept"),
        ]
        main(
            [
                "erase",
                *location_args,
                "--measurement",
                "mem",
                "--tag",
                "site",
                "--value",
                "closed",
            ]
        )
        return list(map(json.loads, capsys.readouterr().out.splitlines()))

    assert {
        report["layer"]: report["erased_rows"] for report in run_erase_command()
    } == {"raw": 2, "rollup": 2, "backup": 0}
    rerun_reports = run_erase_command()
    assert {report["erased_rows"] for report in rerun_reports} == {0}
    assert_same_rows(source.read("mem"), rows[2:])
    files = tmp_path.rglob("part-*.parquet")
    leftover_folders = {
        str(file.parent)
        for file in files
        if "gone" in pq.ParquetFile(file).read()["host"].to_pylist()
    }
    assert leftover_folders == {
        folder for report in rerun_reports for folder in report["left_to_delete"]
    }
    assert all("_undo" in folder for folder in leftover_folders)
