"""Test that readings are deduplicated in partitions whose size stays bounded as the table grows."""

from pyspark.sql.functions import count, spark_partition_id

from rollkeep.operators.downsample import readings
from tests.helpers import assert_same_rows, at, make_df
from tests.plans import plan_text


def test_partition_size_stays_bounded_as_single_series_grows(spark, monkeypatch):
    monkeypatch.setattr("rollkeep.operators.spreading.TASK_ROWS", 1000)
    for row_count in (20_000, 80_000):
        df = spark.range(0, row_count, 1, 1).selectExpr(
            "string(id div 1000000) AS host",
            "TIMESTAMP_NTZ '2024-01-10' + INTERVAL 1 MINUTE * id AS time",
            "id AS value",
        )
        readings_df = readings(df)
        assert "Aggregate" not in plan_text(readings_df).rpartition("Exchange")[2]
        partition_sizes = [
            size
            for _, size in readings_df.groupBy(spark_partition_id())
            .agg(count("value"))
            .collect()
        ]
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 1500


def test_readings_preserve_null_keys_and_timestamps(spark):
    rows = [
        (host, time, value)
        for host in ("a", None)
        for time in (at(), None)
        for value in (1, 2)
    ]
    readings_df = readings(
        make_df(spark, "host string, time timestamp_ntz, value int", rows)
    )
    assert_same_rows(readings_df, [row for row in rows if row[2] == 2])
