import gzip
import hashlib
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError, URLError

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from rollkeep.files import Location
from rollkeep.plans.remote_sync import sync_bucket
from rollkeep.sources.folder_store import FolderStore
from rollkeep.sources.remote import TransferConfig, pull
from rollkeep.sources.sql_store import SqlStore
from tests.helpers import NOW, assert_same_rows, at, data_files

FAST_TRANSFER_CONFIG = TransferConfig(
    rows_per_read=2, connections=3, batch_lines=2, pause_seconds=0
)
NANOS = [
    1_704_844_800_000_000_000 + offset
    for offset in (1, 900_000_000_999, 900_000_001_000, 1_800_000_000_001)
]


@pytest.fixture
def export(tmp_path):
    folder = tmp_path / "export"
    minutes = range(0, 101, 5)
    folder.mkdir()
    samples = pa.table(
        {
            "time": [at(minute) for minute in minutes],
            "host": ["a"] * len(minutes),
            "v": list(minutes),
        }
    )
    pq.write_table(samples, folder / "cpu.parquet", row_group_size=8)
    pq.write_table(samples, folder / "unindexed.parquet", write_statistics=False)
    pq.write_table(samples.slice(0, 0), folder / "idle.parquet")
    catalog = pa.table(
        {"db_schema_name": ["iox"] * 3, "table_name": ["cpu", "dropped", "idle"]}
    )
    pq.write_table(catalog, folder / "bucket_catalog.parquet")
    return folder


@pytest.mark.parametrize("measurement", ["cpu", "unindexed", "idle"])
def test_time_ranges_cover_every_row_once(spark, export, measurement):
    pulled_df = pull(
        spark, FolderStore(str(export), "unused"), measurement, FAST_TRANSFER_CONFIG
    )
    assert_same_rows(pulled_df, pq.read_table(export / f"{measurement}.parquet"))


@pytest.mark.parametrize("stored_as", [pa.timestamp("ns"), pa.timestamp("ns", "UTC")])
def test_pull_preserves_nanosecond_precision(spark, export, stored_as):
    pq.write_table(
        pa.table({"time": pa.array(NANOS, stored_as)}), export / "exact.parquet"
    )
    assert_same_rows(
        pull(spark, FolderStore(str(export), "unused"), "exact", FAST_TRANSFER_CONFIG),
        zip(NANOS),
    )


def test_oversized_time_range_is_read_completely(spark, export):
    burst = pa.table(
        {"time": [at(0)] * 200 + [at(60)], "host": list(map(str, range(201)))}
    )
    pq.write_table(burst, export / "burst.parquet", row_group_size=8)
    assert_same_rows(
        pull(spark, FolderStore(str(export), "unused"), "burst", FAST_TRANSFER_CONFIG),
        burst,
    )


def test_requests_stay_bounded_and_partitions_balanced_with_skewed_timestamps(
    spark, export
):
    @dataclass(frozen=True)
    class RowLimitedStore(FolderStore):
        def read(self, *request):
            batches = list(super().read(*request))
            assert sum(map(len, batches)) <= 200
            return batches

    times = [
        datetime(1970, 1, 1),
        *map(at, range(4000)),
        *(at(7, step / 100) for step in range(500)),
    ]
    pq.write_table(pa.table({"time": times}), export / "uneven.parquet")
    pulled_df = pull(
        spark,
        RowLimitedStore(str(export), "unused"),
        "uneven",
        TransferConfig(rows_per_read=200, connections=4),
    )
    partition_sizes = [
        size for _, size in pulled_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(times) and max(partition_sizes) < 0.35 * len(
        times
    )


def test_unsplittable_read_is_retried(spark, export):
    @dataclass(frozen=True)
    class FailOnceStore(FolderStore):
        tries: list

        def read(self, *request):
            yield from super().read(*request)
            self.tries.append(request)
            if len(self.tries) == 1:
                raise ConnectionResetError

    single_timestamp_table = pa.table({"time": [at()] * 500, "v": range(500)})
    pq.write_table(single_timestamp_table, export / "instant.parquet", row_group_size=8)
    store = FailOnceStore(Location(spark, str(export)).qualified().path, "unused", [])
    assert store.export_path.startswith("file:/")
    assert_same_rows(
        pull(spark, store, "instant", FAST_TRANSFER_CONFIG), single_timestamp_table
    )


def test_pull_merges_schemas_with_different_columns_and_nullability(spark, export):
    (export / "mem.parquet").mkdir()
    strict_schema = pa.schema(
        [("time", pa.timestamp("us")), pa.field("host", pa.string(), nullable=False)]
    )
    pq.write_table(
        pa.table([[at(0)], ["a"]], schema=strict_schema),
        export / "mem.parquet" / "0.parquet",
    )
    pq.write_table(
        pa.table({"v": [1], "time": [at(1)]}), export / "mem.parquet" / "1.parquet"
    )
    pulled_df = pull(
        spark, FolderStore(str(export), "unused"), "mem", FAST_TRANSFER_CONFIG
    )
    assert_same_rows(pulled_df, [(at(0), "a", None), (at(1), None, 1)])


def test_sql_store_reads_time_ranges_at_full_precision(spark):
    def connect():
        query = f"SELECT make_timestamp_ns(unnest({NANOS})) AS time, 'a' AS host"
        return duckdb.connect().execute(f'CREATE VIEW "my ""cpu""" AS {query}')

    store = SqlStore(connect, "unused")
    assert store.catalog()["table_name"].to_pylist() == ['my "cpu"']
    assert_same_rows(
        pull(spark, store, 'my "cpu"', FAST_TRANSFER_CONFIG),
        [(time, "a") for time in NANOS],
    )


def test_sql_store_posts_batches_and_distinguishes_transient_from_permanent_errors():
    # The URL and token are dummy values; urlopen is mocked, so no request is sent.
    store = SqlStore(
        duckdb.connect,
        "https://store.invalid/write",
        lambda: {"Authorization": "Token made-up"},
    )
    with mock.patch("urllib.request.urlopen") as mock_urlopen:
        store.write(["m v=1 1", "m v=2 2"])
        (request,) = mock_urlopen.call_args.args
        assert gzip.decompress(request.data) == b"m v=1 1\nm v=2 2"
        assert request.get_header("Authorization") == "Token made-up"
        for status in (None, 429, 503, 400):
            mock_urlopen.side_effect = (
                HTTPError(store.write_url, status, "no", {}, None)
                if status
                else URLError("no route")
            )
            with pytest.raises(RuntimeError if status == 400 else ConnectionError):
                store.write(["m v=1 1"])


def test_sync_recovers_when_every_request_fails_once(export, outputs, tmp_path):
    @dataclass(frozen=True)
    class FlakyStore(FolderStore):
        def fail_once(self, *request):
            marker_file = Path(
                self.export_path,
                hashlib.sha256(repr(request).encode()).hexdigest() + ".failed",
            )
            if not marker_file.exists():
                marker_file.touch()
                raise ConnectionResetError

        def read(self, *request):
            yield from super().read(*request)
            self.fail_once(*request)

        def write(self, lines):
            super().write(lines)
            self.fail_once(lines)

    outcomes = sync_bucket(
        FlakyStore(str(export), str(tmp_path / "inbox")),
        outputs,
        NOW,
        transfer=FAST_TRANSFER_CONFIG,
    )
    results = [(outcome.status, outcome.written_rows) for outcome in outcomes]
    assert results == [("written", 11), ("failed", None), ("empty", 0)]
    batches = [file.read_text().splitlines() for file in data_files(tmp_path / "inbox")]
    assert max(map(len, batches)) == FAST_TRANSFER_CONFIG.batch_lines
    # 12 reads: six ranges in the first hour, and five in the second, of which one is empty and two are split in half.
    assert len(list(export.glob("*.failed"))) == 12 + len(batches)
    means = sorted(
        float(line.split()[1].removeprefix("v=")) for lines in batches for line in lines
    )
    assert means == [start + 2.5 for start in range(0, 100, 10)] + [100]


@pytest.mark.parametrize(("error", "tries"), [(TimeoutError, 3), (PermissionError, 1)])
def test_retries_only_transient_errors_up_to_max_attempts(error, tries):
    calls = []

    def failing_request():
        calls.append(1)
        raise error

    with pytest.raises(error):
        FAST_TRANSFER_CONFIG.call(failing_request)
    assert len(calls) == tries
