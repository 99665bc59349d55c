"""Tests that every query with a SQL equivalent matches DuckDB's result for that SQL."""

import pytest

from rollkeep.queries import all_queries, expected_sql
from rollkeep.session import map_concurrently
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_query_matches_reference_sql(
    spark, sample_bucket, awkward_bucket, empty_bucket, name
):
    query = all_queries()[name]
    sql = expected_sql()[name]
    buckets = [sample_bucket, awkward_bucket, empty_bucket]
    map_concurrently(
        spark,
        lambda bucket_path: assert_matches_sql(
            query(spark, bucket_path), bucket_path, sql
        ),
        buckets,
    )
