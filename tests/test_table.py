from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, raise_error

from rollkeep import Table
from rollkeep.cli import main
from rollkeep.operators.merge import insert_missing, merge_fields, replace_rows
from rollkeep.plans.maintenance import purge_expired
from tests.helpers import Stopped, assert_same_rows, at, data_files, make_df, stopping

KEY_COLUMNS = ["host", "time"]
STORED_ROWS = [("a", at(days=day), float(day)) for day in range(3)] + [
    (None, at(), 7.0)
]


def rows(spark, values):
    return make_df(spark, "host string, time timestamp_ntz, v double", values)


def append(stored, new):
    return stored.unionByName(new)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    assert table.create(rows(spark, STORED_ROWS)) == len(STORED_ROWS)
    return table


@pytest.mark.parametrize(
    ("rule", "winners"),
    [
        (replace_rows, (None, 8.0)),
        (merge_fields, (0.0, 8.0)),
        (insert_missing, (0.0, 7.0)),
    ],
)
def test_merge_rules(spark, table, rule, winners):
    new_rows = [("a", at(), None), (None, at(), 8.0), ("b", at(days=5), 5.0)]
    assert table.merge(rows(spark, new_rows), partial(rule, on=KEY_COLUMNS)) == 3
    assert_same_rows(
        table.read(),
        [
            ("a", at(), winners[0]),
            (None, at(), winners[1]),
            *STORED_ROWS[1:3],
            new_rows[2],
        ],
    )


def test_merge_rewrites_only_affected_partitions_as_plain_parquet(spark, table):
    original_files = set(data_files(table.path))
    table.merge(rows(spark, [("b", at(days=1), 9.0)]), append)
    assert {
        file.parent.name for file in original_files ^ set(data_files(table.path))
    } == {"stored_period=2024-01-11"}
    assert not list(Path(table.path, "_undo").iterdir())
    assert_same_rows(spark.read.parquet(table.path).drop("stored_period"), table.read())


def test_new_column_is_null_in_unaffected_partitions(spark, table):
    new_df = make_df(
        spark, "host string, time timestamp_ntz, `w.x` bigint", [("a", at(days=1), 4)]
    )
    table.merge(new_df, partial(merge_fields, on=KEY_COLUMNS))
    assert_same_rows(
        table.read(),
        [(*row, 4 if row[1] == at(days=1) else None) for row in STORED_ROWS],
    )


def test_merge_rejects_column_type_change(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.create(
        make_df(spark, "host string, time timestamp_ntz, v bigint", [("a", at(), 1)])
    )
    with pytest.raises(ValueError, match="'v'"):
        table.merge(rows(spark, [("a", at(days=1), 0.5)]), append)
    assert_same_rows(table.read(), [("a", at(), 1)])


def test_labelled_merge_is_idempotent(spark, table):
    new_rows = [("a", at(), 1.0)]
    for label in ("first", "second", "first"):
        table.merge(rows(spark, new_rows), append, label)
    assert_same_rows(table.read(), STORED_ROWS + new_rows * 2)


@pytest.mark.parametrize("step", ["_record", "_overwrite", "_apply"])
@pytest.mark.parametrize("after", [False, True])
def test_interrupted_merge_is_atomic_and_retryable(spark, table, step, after):
    new_rows = [("b", at(days=day), 9.0) for day in (0, 2, 4)]
    with stopping(Table, step, after=after), pytest.raises(Stopped):
        table.merge(rows(spark, new_rows), append, "load")
    assert_same_rows(
        table.read(),
        STORED_ROWS + new_rows if (step, after) == ("_apply", True) else STORED_ROWS,
    )
    table.merge(rows(spark, new_rows), append, "load")
    assert_same_rows(
        spark.read.parquet(table.path).drop("stored_period"), STORED_ROWS + new_rows
    )


def test_interruption_between_partition_delete_and_replace_loses_no_rows(spark, table):
    new_rows = [("b", at(), 9.0)]
    later_rows = [("c", at(days=2), 1.0)]
    with stopping(Table, "_overwrite"), pytest.raises(Stopped):
        table.merge(rows(spark, new_rows), append)
    for file in data_files(Path(table.path, "stored_period=2024-01-10")):
        file.unlink()
    assert_same_rows(table.read(), STORED_ROWS)
    table.merge(rows(spark, later_rows), append)
    assert_same_rows(
        spark.read.parquet(table.path).drop("stored_period"), STORED_ROWS + later_rows
    )


@pytest.mark.parametrize("step", ["_overwrite", "_record"])
def test_rollback_removes_new_partitions_and_columns_and_tolerates_interruption(
    spark, table, step
):
    new_column_df = make_df(
        spark,
        "host string, time timestamp_ntz, w bigint",
        [("b", at(days=day), 1) for day in (0, 9)],
    )
    later_rows = [("c", at(days=2), 1.0)]
    with stopping(Table, "_overwrite", after=True), pytest.raises(Stopped):
        table.merge(new_column_df, partial(merge_fields, on=KEY_COLUMNS))
    with stopping(Table, step, after=True), pytest.raises(Stopped):
        table.merge(rows(spark, later_rows), append)
    assert_same_rows(table.read(), STORED_ROWS)
    table.merge(rows(spark, later_rows), append)
    assert_same_rows(table.read(), STORED_ROWS + later_rows)


def test_uncommitted_rows_from_interrupted_first_write_are_never_visible(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    with stopping(Table, "_overwrite", after=True), pytest.raises(Stopped):
        table.merge(rows(spark, STORED_ROWS), append)
    assert not table.exists()
    table.merge(rows(spark, STORED_ROWS[:1]), append)
    assert_same_rows(table.read(), STORED_ROWS[:1])


def test_merge_with_failing_input_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="made to fail"):
        table.merge(
            rows(spark, STORED_ROWS).withColumn(
                "v", raise_error("made to fail").cast("double")
            ),
            append,
        )
    assert_same_rows(table.read(), STORED_ROWS)


def test_rewrite_rejects_rows_outside_selected_partitions(table):
    with pytest.raises(Exception, match="outside the rewritten periods"):
        table.rewrite(
            [at().date()],
            lambda stored: stored.withColumn("time", expr("time + INTERVAL 1 DAY")),
        )
    assert_same_rows(table.read(), STORED_ROWS)


def test_merge_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).merge(rows(spark, STORED_ROWS), append)
    assert [file.name for file in tmp_path.iterdir()] == ["precious.txt"]


def test_read_rejects_mismatched_partition_span(spark, table):
    with pytest.raises(ValueError, match="periods of 1 days"):
        Table(spark, table.path, span_days=7).read()


def test_purge_removes_expired_rows_from_reopened_table_and_is_idempotent(spark, table):
    rows_after_cutoff = [("a", at(0, 1e-6, days=1), 3.0)]
    table.merge(rows(spark, rows_after_cutoff), append)
    latest_partition_file = data_files(table.path)[-1]
    assert (
        purge_expired(
            Table.open(spark, table.path),
            now=at(days=3),
            horizon="2day",
            overwrite=True,
        )
        == []
    )
    assert_same_rows(
        spark.read.parquet(table.path).drop("stored_period"),
        [STORED_ROWS[2], *rows_after_cutoff],
    )
    files = data_files(table.path)
    main(
        [
            "purge",
            "--table",
            table.path,
            "--now",
            at(days=3).isoformat(),
            "--horizon",
            "2day",
            "--overwrite",
        ]
    )
    assert data_files(table.path) == files and latest_partition_file in files


def test_purge_without_overwrite_soft_deletes_whole_partitions(spark, table):
    files = data_files(table.path)
    reopened = Table(spark, table.path)
    expired_folders = purge_expired(reopened, now=at(days=3), horizon="2day")
    assert [Path(folder).name for folder in expired_folders] == [
        "stored_period=2024-01-10",
        "stored_period=2024-01-11",
    ]
    assert data_files(table.path) == files
    assert_same_rows(reopened.read(), [STORED_ROWS[2]])
    assert purge_expired(reopened, now=at(days=3), horizon="2day") == []
    reopened.merge(rows(spark, [("late", at(), 1.0)]), append)
    assert_same_rows(reopened.read(), [STORED_ROWS[2], ("late", at(), 1.0)])
