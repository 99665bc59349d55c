"""Tests that backups and layout comparisons avoid unnecessary shuffles and writes."""

import pytest
from pyspark.sql.functions import expr, lit

from rollkeep.operators.thinning import thin, thin_and_sort
from rollkeep.plans.inspection import compare_layouts
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.plans import plan_text, get_shuffle_types, written_plans
from tests.test_scale import LARGE_SCALE_SETTINGS, largest_partition_fraction


def samples(spark, n_rows):
    return spark.range(0, n_rows, 1, 24).selectExpr(
        "if(id % 97 = 1, NULL, TIMESTAMP_NTZ '1969-12-31 23:00' + INTERVAL 20 SECOND * (id div 50)) AS time",
        "nullif(string(id % 25), '0') AS host",
        "sha2(string(id), 256) AS v",
    )


@pytest.mark.parametrize("clones", [0, 60_000])
def test_thin_and_sort_matches_thin_and_splits_skewed_keys(spark, clones):
    skewed_time = expr("TIMESTAMP_NTZ '1970-01-01' + INTERVAL 50 SECOND * int(v > '1')")
    df = samples(spark, 20_000).union(
        samples(spark, clones).withColumns({"host": lit("7"), "time": skewed_time})
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        sorted_df = thin_and_sort(df)
        assert clones or get_shuffle_types(plan_text(sorted_df)) == ["range"]
        actual = collect_rows(sorted_df)
        assert_same_rows(actual, thin(df))
        assert actual == sorted(actual, key=lambda row: (row[1], row[0]))
        assert largest_partition_fraction(sorted_df) < 0.2


def test_compare_layouts_writes_all_thinned_rows_once_per_trial(spark, monkeypatch):
    df, trial_outputs = samples(spark, 20_000), []

    def fake_size(location):
        trial_outputs.append(collect_rows(spark.read.parquet(location.path)))
        return 1

    monkeypatch.setattr("rollkeep.files.Location.size", fake_size)
    with settings(spark, LARGE_SCALE_SETTINGS), written_plans() as plans:
        trials = compare_layouts(spark, {"load": df}, ["snappy", "gzip"]).collect()
    assert len(plans) == len(trials) == len(trial_outputs) == 6
    assert not any("SortMergeJoin" in plan for _, plan in plans)
    expected = collect_rows(thin(df))
    for trial_rows in trial_outputs:
        assert_same_rows(trial_rows, expected)
