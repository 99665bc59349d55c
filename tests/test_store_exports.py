"""Tables as a store exports them: nanosecond times, unsigned fields, day folders, names that differ only in case."""

import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rollkeep import Bucket, Policy, run_bucket
from rollkeep.functions.clock import with_event_time
from rollkeep.plans.measurement_run import get_target_table
from rollkeep.queries import all_queries, runs, writes
from rollkeep.session import map_concurrently
from rollkeep.sinks.export import count_out_of_range_values
from tests.awkward import TABLES
from tests.helpers import (
    NOW,
    assert_same_rows,
    at,
    data_files,
    make_df,
    nanos,
    collect_rows,
)

# Sizes in bytes depend on the types of the files, and these jobs may pick any of several rows.
SIZE_DEPENDENT_COLUMNS = (
    "backup_bytes",
    "stored_bytes",
    "bytes_per_row",
    "smallest",
    "summary",
    "error",
)
DETERMINISTIC_COLUMNS_BY_QUERY = {
    "support_sample": ["host", "host_rows"],
    "preview_earliest_rows": ["time", "host"],
}
MEASUREMENT_QUERIES = {
    name: job
    for name, job in all_queries().items()
    if job.__module__ != writes.__name__ and name != "stream_point_ingest"
}


@pytest.fixture(scope="module")
def small_bucket(sample_bucket):
    return str(Path(sample_bucket).with_name("sf0.001"))


@pytest.fixture(scope="module")
def nanosecond_bucket(small_bucket, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nanoseconds")
    for name in TABLES:
        rows = pq.read_table(f"{small_bucket}/{name}.parquet")
        kinds = {
            "time": pa.timestamp("ns"),
            "bytes_recv": pa.uint64(),
            "bytes_sent": pa.uint64(),
        }
        schema = pa.schema(
            field.with_type(kinds.get(field.name, field.type)) for field in rows.schema
        )
        pq.write_table(rows.cast(schema), folder / f"{name}.parquet")
    return str(folder)


def assert_same_results(spark, job, buckets):
    def result(bucket_path):
        rows = job(spark, bucket_path)
        return (
            rows.dtypes,
            rows.select(*DETERMINISTIC_COLUMNS_BY_QUERY.get(job.__name__, rows.columns))
            .drop(*SIZE_DEPENDENT_COLUMNS)
            .toArrow(),
        )

    (types, rows), (other_types, other_rows) = map_concurrently(spark, result, buckets)
    assert types == other_types
    assert_same_rows(rows, other_rows)


@pytest.mark.parametrize("name", sorted(MEASUREMENT_QUERIES))
def test_a_job_gives_the_same_result_on_nanosecond_tables(
    spark, small_bucket, nanosecond_bucket, name
):
    assert_same_results(
        spark, MEASUREMENT_QUERIES[name], [small_bucket, nanosecond_bucket]
    )


def test_date_folders_change_no_status_and_no_target(spark, small_bucket, tmp_path):
    for name in TABLES:
        rows = pq.read_table(f"{small_bucket}/{name}.parquet")
        path = tmp_path / f"{name}.parquet"
        if "time" in rows.column_names:
            pq.write_to_dataset(
                rows.append_column("day", pc.strftime(rows["time"], "%Y%m")),
                path,
                ["day"],
            )
        else:
            pq.write_table(rows, path)
    for job in (runs.bucket_run, runs.bucket_run_rollups, runs.passthrough_write):
        assert_same_results(spark, job, [small_bucket, str(tmp_path)])


@pytest.mark.parametrize(
    "spelling", ["day=%Y%m%d", "date=%Y-%m-%d", "year=%Y/month=%m"]
)
def test_a_run_without_backup_never_opens_expired_folders(
    spark, tmp_path, outputs, capsys, spelling
):
    for time in (datetime(2023, 6, 1), at()):
        folder = tmp_path / "k=v" / "cpu.parquet" / f"{time:{spelling}}" / "host=007"
        folder.mkdir(parents=True)
        pq.write_table(pa.table({"time": [time], "v": [1.0]}), folder / "rows.parquet")
    source = Bucket(spark, str(tmp_path / "k=v"))
    recent = source.read("cpu", Policy().cutoff(NOW))
    recent.explain("formatted")
    assert re.search(rf"PartitionFilters: .*{spelling[:3]}", capsys.readouterr().out)
    assert (
        collect_rows(recent) == [(at(), 1.0, "007")] and source.read("cpu").count() == 2
    )
    run_bucket(source, outputs, NOW, Policy(backup=False))
    assert collect_rows(get_target_table("cpu", outputs).read()) == [("007", at(), 1.0)]


def test_backups_and_targets_keep_the_store_s_types_and_names(spark, tmp_path, outputs):
    times = pa.array(
        [nanos(at()) + 1, nanos(at()) + 2, nanos(at(1))], pa.timestamp("ns")
    )
    fields = {"n": pa.array([5, 2**64 - 1, None], pa.uint64()), "N": [9.0, 1.0, 3.0]}
    export = pa.table(
        {"time": times, "host": ["a"] * 3, "Host": ["x", "y", "z"], **fields}
    )
    (tmp_path / "odd place").mkdir()
    pq.write_table(export, tmp_path / "odd place" / "net 50%25.parquet")
    for _ in range(2):
        (outcome,) = run_bucket(
            Bucket(spark, str(tmp_path / "odd place")), outputs, NOW
        )
        assert (outcome.measurement, outcome.status) == ("net 50%", "written")
        (backup,), target = data_files(outputs.backups), get_target_table(
            "net 50%", outputs
        )
        assert pq.ParquetFile(backup).read() == export[1:]
        assert pq.read_metadata(backup).row_group(0).column(0).compression == "GZIP"
        assert {
            pq.read_schema(file).field("time").type for file in data_files(target.path)
        } == {pa.timestamp("ns")}
        assert collect_rows(with_event_time(target.read())) == [
            ("a", at(), float(2**64), 2.0)
        ]


def test_true_decimals_stay_decimals_and_are_reported_when_out_of_range(
    spark, tmp_path, outputs
):
    rows = [
        (at(minute), "a", Decimal(count))
        for minute, count in enumerate([-1, 0, 2**64 - 1, 2**64])
    ]
    counters = make_df(spark, "time timestamp_ntz, host string, n decimal(20,0)", rows)
    counters.write.parquet(str(tmp_path / "source" / "net.parquet"))
    run_bucket(Bucket(spark, str(tmp_path / "source")), outputs, NOW)
    assert_same_rows(pq.ParquetFile(data_files(outputs.backups)[0]).read(), rows)
    assert count_out_of_range_values(counters) == {"n": 2}
