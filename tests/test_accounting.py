"""Tests that the row outcome audit keeps task size bounded as the table grows."""

import re
from datetime import date

from rollkeep.operators.audit import audit_row_outcomes
from tests.helpers import NOW, assert_same_rows
from tests.plans import plan_text, get_shuffle_types


def test_timestamp_and_minute_counts_share_one_shuffle_sized_by_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr("rollkeep.operators.spreading.TASK_ROWS", 100)
    time_expr = "if(id = 12000, NULL, TIMESTAMP_NTZ '1969-12-31 23:10' + INTERVAL 1 SECOND * (id div 2)) AS time"
    outcomes = audit_row_outcomes(
        spark.range(0, 12_001, 1, 2).selectExpr(
            "string(id div 1000000) AS host", time_expr
        ),
        NOW,
    )
    plan = plan_text(outcomes)
    first_stage = plan.rpartition("Exchange")[2]
    assert (
        get_shuffle_types(plan) == ["hash", "hash"] and "Aggregate" not in first_stage
    )
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", first_stage)[1]) >= 120
    assert_same_rows(
        outcomes,
        [
            (day, 6000, 0, 5900, 100, 0)
            for day in (date(1969, 12, 31), date(1970, 1, 1))
        ],
    )
