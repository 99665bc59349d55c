"""Tests that backup and erasure avoid unnecessary shuffles and keep every storage layer sorted."""

import pyarrow.parquet as pq

from rollkeep import Bucket, Table, thin
from rollkeep.plans.erasure import erase_tagged
from rollkeep.plans.measurement_run import back_up
from tests.helpers import assert_same_rows, data_files, collect_rows, settings
from tests.plans import get_shuffle_types, written_plans
from tests.test_scale import LARGE_SCALE_SETTINGS


def rows_by_file(path):
    return [collect_rows(pq.ParquetFile(file).read()) for file in data_files(path)]


def test_backup_shuffles_once_and_table_erasure_does_not_shuffle(
    spark, outputs, tmp_path
):
    df = spark.range(40_000).selectExpr(
        "string(id % 20) AS host",
        "TIMESTAMP_NTZ '2024-01-10 12:00' + INTERVAL 40 SECOND * (id div 20) AS time",
        "if(id % 10 = 3, 'closed', 'open') AS site",
    )
    source = Bucket(spark, str(tmp_path / "bucket"))
    backup = outputs.backup_path("mem")
    table = Table(spark, source.location("mem").path, sort_by=("host", "time"))
    with settings(spark, LARGE_SCALE_SETTINGS):
        table.create(df)
        with written_plans() as plans:
            back_up(table.read(), "mem", outputs)
        assert [get_shuffle_types(plan) for _, plan in plans] == [["range"]]
        assert len(data_files(backup)) > 1 and sum(rows_by_file(backup), []) == sorted(
            collect_rows(thin(df))
        )
        with written_plans() as plans:
            erase_tagged(source, outputs, "mem", "site", "closed")
    assert [get_shuffle_types(plan) for path, plan in plans if path == table.path] == [
        []
    ]
    remaining_df = df.where("site = 'open'")
    assert_same_rows(sum(rows_by_file(table.path), []), remaining_df)
    assert all(file_rows == sorted(file_rows) for file_rows in rows_by_file(table.path))
    assert sum(rows_by_file(backup), []) == sorted(collect_rows(thin(remaining_df)))
