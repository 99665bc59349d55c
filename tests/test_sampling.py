"""Test that sampling runs in partitions whose size stays bounded as the table grows."""

import re

from rollkeep.operators.ranking import sample_per_series
from tests.helpers import assert_same_rows, collect_rows
from tests.plans import written_plans


def test_partition_count_scales_with_rows_without_changing_sample(spark, monkeypatch):
    df = spark.range(0, 12_000, 1, 2).selectExpr(
        "string(greatest(id % 20, 15)) AS host", "id % 5000 AS value"
    )
    expected = collect_rows(sample_per_series(df, ["host"], size=7))
    monkeypatch.setattr("rollkeep.operators.spreading.TASK_ROWS", 100)
    monkeypatch.setattr("rollkeep.operators.ranking._PIECE_ROWS", 10, raising=False)
    with written_plans() as plans:
        assert_same_rows(sample_per_series(df, ["host"], size=7), expected)
    (first_stage,) = (
        plan.partition("REPARTITION_BY_NUM")
        for path, plan in plans
        if "drawn-hashes" in path
    )
    assert first_stage[2] and "Aggregate" not in first_stage[2]
    assert int(re.search(r"_piece#\w+, (\d+)\), $", first_stage[0])[1]) >= 120
