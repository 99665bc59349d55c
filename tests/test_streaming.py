"""Tests that incremental loads and streams match a full batch run, regardless of arrival order or interruptions."""

import random
from math import nan
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollkeep import Bucket, Policy, Table, downsample, thin
from rollkeep.operators.gaps import activity, sessionize_activity
from rollkeep.plans.incremental import IncrementalArchive, IncrementalRollup
from rollkeep.sinks.ledger import Ledger
from rollkeep.sinks.point_store import PointStore
from rollkeep.streaming.ingest import start_ingest_stream
from rollkeep.streaming.runner import StreamConfig, replay, watch_folder
from rollkeep.streaming.samples import (
    start_activity_stream,
    start_archive_stream,
    start_last_values_stream,
    start_means_stream,
    start_peaks_stream,
    last_values,
)
from tests.helpers import (
    Stopped,
    assert_same_rows,
    at,
    data_files,
    make_df,
    collect_rows,
    stopping,
)

GAUGE_SCHEMA = "time timestamp_ntz, host string, v double"
LOG_SCHEMA = (
    "write_id bigint, received_at timestamp_ntz, bucket_name string, line string"
)


class Inbox:
    """A file stream source where each delivery writes one file and therefore produces one micro-batch."""

    def __init__(self, spark, folder, ddl):
        self.spark = spark
        self.ddl = ddl
        self.path = str(folder / "inbox")
        self.run = StreamConfig(str(folder / "checkpoint"))

    def deliver(self, rows):
        make_df(self.spark, self.ddl, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )

    def stream(self):
        return watch_folder(self.spark, self.path, self.ddl, files_per_batch=1)


def archive_job(spark, path):
    archive = IncrementalArchive(spark, path)
    return (
        archive.table,
        lambda stream, config: start_archive_stream(stream, archive, config),
        thin,
    )


def means_job(spark, path):
    rollup = IncrementalRollup.under(spark, path, "cpu")
    return (
        rollup.target,
        lambda stream, config: start_means_stream(stream, rollup, config),
        lambda df: downsample(thin(df)),
    )


def peaks_job(spark, path):
    table = Table(spark, path)
    policy = Policy(width="1min", agg="max", drop="never")
    return (
        table,
        lambda stream, config: start_peaks_stream(stream, table, config),
        policy.downsample,
    )


def activity_job(spark, path):
    table = Table(spark, path)
    return (
        table,
        lambda stream, config: start_activity_stream(stream, table, config),
        activity,
    )


def last_values_job(spark, path):
    table = Table(spark, path, span_days=None)
    keys = ["host"]
    return (
        table,
        lambda stream, config: start_last_values_stream(stream, table, config, keys),
        lambda df: last_values(df, keys),
    )


@pytest.mark.parametrize(
    "job", [archive_job, means_job, peaks_job, activity_job, last_values_job]
)
@pytest.mark.parametrize("merges_in_batch", [True, False])
def test_interrupted_stream_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, job, merges_in_batch
):
    rng = random.Random(1)
    inbox = Inbox(spark, tmp_path, GAUGE_SCHEMA)
    inbox.run = StreamConfig(
        inbox.run.checkpoint, max_rewrite=1e9 if merges_in_batch else 0
    )
    table, start_stream, batch_transform = job(spark, str(tmp_path / "table"))

    def generate_sample():
        time = at(rng.randrange(-12, 12), rng.choice([0, 30]), rng.choice([0, 0, 400]))
        return (
            time,
            rng.choice(["a", "b", None]),
            rng.choice([1.0, 2.0, 7.0, nan, None]),
        )

    inbox.deliver([generate_sample() for _ in range(100)])
    start_stream(inbox.stream(), inbox.run).awaitTermination()
    # Fail first during a write, then after a write but before the stream commits the batch.
    for step in ("_overwrite", "_apply"):
        inbox.deliver([generate_sample() for _ in range(100)])
        with stopping(Table, step, after=True), pytest.raises(
            (StreamingQueryException, Stopped)
        ) as exc_info:
            start_stream(inbox.stream(), inbox.run).awaitTermination()
        assert "Stopped" in exc_info.exconly()
    start_stream(inbox.stream(), inbox.run).awaitTermination()
    assert_same_rows(table.read(), batch_transform(spark.read.parquet(inbox.path)))


@pytest.mark.parametrize(
    "job", [archive_job, means_job, peaks_job, activity_job, last_values_job]
)
def test_small_batches_are_staged_without_rewriting_existing_partition(
    spark, tmp_path, job
):
    rng = random.Random(2)
    inbox = Inbox(spark, tmp_path, GAUGE_SCHEMA)
    table, start_stream, batch_transform = job(spark, str(tmp_path / "table"))
    inbox.deliver(
        [
            (at(rng.randrange(1440)), str(rng.randrange(9000)), rng.random())
            for _ in range(30_000)
        ]
    )
    start_stream(inbox.stream(), inbox.run).awaitTermination()
    original_files = data_files(tmp_path / "table")
    for second, value in ((10, 5.0), (20, 3.0), (20, 4.0)):
        inbox.deliver([(at(0, second), "new", value), (at(1439, 59), "7", value)])

    # Simulate a crash after the last batch, before the pending batches are merged.
    stream = start_stream(inbox.stream(), inbox.run)
    stream.query.awaitTermination()
    staged_bytes = sum(
        file.stat().st_size for file in Path(inbox.run.checkpoint).rglob("*.parquet")
    )
    assert data_files(tmp_path / "table") == original_files and staged_bytes < 15_000
    expected = collect_rows(batch_transform(spark.read.parquet(inbox.path)))
    assert_same_rows(stream.read(), expected)
    start_stream(inbox.stream(), inbox.run).awaitTermination()
    assert_same_rows(table.read(), expected)


def test_pending_batches_do_not_exceed_max_waiting(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, GAUGE_SCHEMA)
    table = Table(spark, str(tmp_path / "table"))
    for value in (1.0, 2.0, 3.0, 4.0):
        inbox.deliver([(at(), "a", value)])
    stream = start_peaks_stream(
        inbox.stream(),
        table,
        StreamConfig(inbox.run.checkpoint, max_rewrite=0, max_waiting=2),
    )
    stream.query.awaitTermination()
    assert collect_rows(table.read()) == [("a", at(), 3.0)]
    stream.stop()
    assert collect_rows(table.read()) == [("a", at(), 4.0)] and not list(
        Path(inbox.run.checkpoint).rglob("*.parquet")
    )


def test_late_samples_can_invalidate_and_restore_written_bin(spark, tmp_path):
    rollup = IncrementalRollup.under(spark, str(tmp_path), "cpu")
    steps = [
        ((at(0, 10), "a", 1.0), [1.0]),
        ((at(0, 20), "a", None), []),
        ((at(0, 20), "a", 5.0), [5.0]),
    ]
    for index, (sample, expected_means) in enumerate(steps):
        rollup.add(make_df(spark, GAUGE_SCHEMA, [sample]), f"load-{index}")
        assert collect_rows(rollup.target.read()) == [
            ("a", at(), mean) for mean in expected_means
        ]


def test_adding_field_preserves_earlier_bins(spark, tmp_path):
    rollup = IncrementalRollup.under(spark, str(tmp_path), "cpu")
    rollup.add(
        make_df(spark, GAUGE_SCHEMA, [(at(0), "a", 1.0), (at(10), "a", 2.0)]), "before"
    )
    rollup.add(
        make_df(spark, f"{GAUGE_SCHEMA}, w bigint", [(at(11), "a", 4.0, 7)]), "after"
    )
    assert_same_rows(
        rollup.target.read(), [("a", at(0), 1.0, None), ("a", at(10), 3.0, 7.0)]
    )


def test_archive_load_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    archive = IncrementalArchive(spark, str(tmp_path))
    first_batch = [(at(days=-1), "a", 1.0), (at(0, 5), "a", 2.0), (at(1), "a", 3.0)]
    second_batch = [(at(0, 9), "a", 4.0), (at(1), "a", 3.0)]
    archive.add(make_df(spark, GAUGE_SCHEMA, first_batch), "first")
    previous_day_file = data_files(tmp_path)[0]
    for _ in range(2):
        archive.add(make_df(spark, GAUGE_SCHEMA, second_batch), "second")
    assert_same_rows(
        archive.table.read(), [first_batch[0], first_batch[2], *second_batch]
    )
    assert previous_day_file.exists() and all(
        file.name.endswith(".gz.parquet") for file in data_files(tmp_path)
    )


def test_late_sample_merges_two_sessions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, GAUGE_SCHEMA)
    table = Table(spark, str(tmp_path / "table"))
    for minutes, sessions in (
        ([0, 20], [(0, 0, 1), (20, 20, 1)]),
        ([10], [(0, 20, 3)]),
    ):
        inbox.deliver([(at(minute), "a", 1.0) for minute in minutes])
        start_activity_stream(inbox.stream(), table, inbox.run).awaitTermination()
        assert_same_rows(
            sessionize_activity(table.read()),
            [("a", at(first), at(last), n) for first, last, n in sessions],
        )


@pytest.mark.parametrize("stopped", [(PointStore, "add"), (Ledger, "record")])
def test_writes_are_ingested_exactly_once_despite_redelivery_and_interruption(
    spark, tmp_path, stopped
):
    inbox = Inbox(spark, tmp_path, LOG_SCHEMA)
    store = PointStore(spark, str(tmp_path / "points"))
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    # Synthetic lines: two valid, one malformed, and one with an expired 1970 timestamp.
    lines = ["m v=1", "junk", "m v=1", "m v=1 5"]
    writes = [(index, at(days=index), "lab", line) for index, line in enumerate(lines)]
    inbox.deliver(writes[:2] * 2)
    inbox.deliver(writes[:3])
    with stopping(*stopped, on_call=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_ingest_stream(inbox.stream(), store, ledger, inbox.run).awaitTermination()
    inbox.deliver(writes)
    start_ingest_stream(inbox.stream(), store, ledger, inbox.run).awaitTermination()
    assert_same_rows(store.points().select("write_id"), [(0,), (2,)])
    assert_same_rows(
        store.quarantine().select("outcome", "line"),
        [("malformed", "junk"), ("expired", "m v=1 5")],
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, GAUGE_SCHEMA)
    table = Table(spark, str(tmp_path / "table"))
    inbox.deliver([(at(), "a", 1.0)])
    query = start_peaks_stream(
        inbox.stream(), table, StreamConfig(inbox.run.checkpoint, every="1 second")
    )
    try:
        query.processAllAvailable()
        inbox.deliver([(at(0, 30), "a", 5.0)])
        query.processAllAvailable()
        assert query.isActive and collect_rows(table.read()) == [("a", at(), 5.0)]
    finally:
        query.stop()


def test_batches_from_new_checkpoint_are_not_treated_as_duplicates(spark, tmp_path):
    archive = IncrementalArchive(spark, str(tmp_path / "archive"))
    for host in ("a", "b"):
        inbox = Inbox(spark, tmp_path / host, GAUGE_SCHEMA)
        inbox.deliver([(at(), host, 1.0)])
        start_archive_stream(inbox.stream(), archive, inbox.run).awaitTermination()
    assert_same_rows(archive.table.read().select("host"), [("a",), ("b",)])


def test_replay_delivers_all_rows_in_multiple_batches(spark, sample_bucket, tmp_path):
    bucket = Bucket(spark, sample_bucket)
    batch_sizes = []
    stream = replay(bucket, "win_disk")
    StreamConfig(str(tmp_path)).start(
        stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == bucket.read("win_disk").count()
