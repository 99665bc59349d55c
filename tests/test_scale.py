"""Test that query plans scale to large, skewed tables."""

import re
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, spark_partition_id

from rollkeep import Bucket, Policy, Table, thin
from rollkeep.operators.ranking import exact_percentile
from rollkeep.queries import audits, insights, rollups, samples, writes
from rollkeep.scratch import materialized, scratch_path
from rollkeep.sinks.snapshot import sort_globally, write_snapshot
from rollkeep.sources.write_log import read_points, tag
from tests.helpers import NOW, data_files, settings

# Lower the thresholds so that Spark treats a small table like a large one.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).agg(count("v")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_retention_filter_is_pushed_down_and_columns_are_pruned(
    spark, sample_bucket, capsys
):
    plan = capture_plan(
        Policy().rollups(Bucket(spark, sample_bucket).read("win_mem"), NOW), capsys
    )
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(pushed_filters) == 2 and all(
        "GreaterThan(time,2024-01-02T00:00)" in filters for filters in pushed_filters
    )
    assert "struct<time:timestamp_ntz,host:string>" in read_schemas and not any(
        "site" in schema for schema in read_schemas
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.rollup_dry_run,
        audits.run_row_accounting,
        insights.error_event_context,
        insights.host_overview,
        insights.load_alert_episodes,
        insights.site_daily_rollup,
        rollups.adaptive_width_downsample,
        rollups.counter_increase_downsample,
        rollups.process_downsample,
        rollups.state_change_compaction,
        rollups.time_weighted_downsample,
        samples.support_sample,
        writes.point_schema_discovery,
    ],
)
def test_plan_avoids_python_udfs_single_partitions_and_cross_joins(
    spark, sample_bucket, capsys, query
):
    plan = capture_plan(query(spark, sample_bucket), capsys)
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_sampling_filters_with_broadcast_semi_join_before_shuffling_full_rows(
    spark, sample_bucket, capsys
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = capture_plan(samples.support_sample(spark, sample_bucket), capsys)
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(.*(Project|Filter).*\n)*.*Scan parquet", plan
    )


def test_point_filters_do_not_reparse_lines(spark, sample_bucket, capsys):
    points_df = read_points(Bucket(spark, sample_bucket).read("write_log"), "cpu")
    plan = capture_plan(
        points_df.where(tag("host").isNotNull() & (col("time_ns") > 0)), capsys
    )
    assert plan.count("true|false|t|f") == 2, "the grammar names the booleans twice"
    assert "StringStartsWith(line,cpu)" in plan


def test_thin_and_sort_stay_balanced_with_hot_host_time_key(spark):
    skewed_df = spark.range(0, 300_000, 1, 24).selectExpr(
        "TIMESTAMP_NTZ '2024-01-10' + INTERVAL 1 MINUTE * if(id % 3 = 0, 0, id div 1000) AS time",
        "if(id % 3 = 0, 'clone', string(id % 1000)) AS host",
        "sha2(string(id), 256) AS v",
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert thin(skewed_df).count() == 300_000
        assert largest_partition_fraction(thin(skewed_df)) < 0.1
        assert (
            largest_partition_fraction(sort_globally(thin(skewed_df), ["host", "time"]))
            < 0.1
        )


def test_exact_percentile_splits_skewed_partition(spark, capsys):
    skewed_df = spark.range(0, 300_000, 1, 24).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS host", "hash(id) / 1 AS value"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        percentiles_df = exact_percentile(skewed_df, ["host"], 95)
        assert len(percentiles_df.collect()) == 1000
        assert "skew=true" in capture_plan(percentiles_df, capsys)


def test_row_counts_stay_exact_after_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is made to fail")

    df = spark.range(0, 60_000, 1, 3).selectExpr(
        "TIMESTAMP_NTZ '2024-01-10' + INTERVAL 5 SECOND * id AS time"
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    table = Table(spark, str(tmp_path / "table"))
    snapshot = write_snapshot(flaky_df, str(tmp_path / "snapshot"))
    assert snapshot.rows == snapshot.read().count() == 60_000
    assert [
        table.merge(flaky_df, lambda stored_df, new_df: stored_df.union(new_df))
        for _ in range(2)
    ] == [60_000, 60_000]
    assert table.read().count() == 120_000


def test_scratch_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    assert scratch_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    files_before = data_files(spark.conf.get("spark.checkpoint.dir"))
    with materialized(spark.range(5), "numbers") as numbers_df:
        assert (
            numbers_df.count() == 5
            and data_files(spark.conf.get("spark.checkpoint.dir")) != files_before
        )
    assert data_files(spark.conf.get("spark.checkpoint.dir")) == files_before


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077", "k8s://https://head"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "anything")
