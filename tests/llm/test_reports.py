import re

import duckdb
import pytest

from rollkeep.llm import queries
from rollkeep.llm.quality_rules import measure
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "report, sql",
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["url_verdicts", "benchmark_overlap"],
)
def test_report_matches_reference_sql(spark, sample_bucket, report, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_bucket}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = report(spark, sample_bucket).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_expression_operators_avoid_udfs_cross_joins_and_single_partitions(
    spark, sample_bucket, sample_docs, capsys
):
    for report in (
        queries.personal_data_spans,
        queries.shard_assignments,
        queries.benchmark_overlap,
    ):
        report(spark, sample_bucket).explain()
    queries.chat_round_trips(
        queries.read(spark, sample_bucket, "conversations")
    ).explain()
    measure(sample_docs).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        capsys.readouterr().out,
    )
