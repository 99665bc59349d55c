import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import col, lit

from rollkeep.llm import queries
from rollkeep.llm.sharding import assign_shards, jump_hash, write_shards
from tests.helpers import assert_same_rows, data_files, make_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_columns_preserved


def reference_jump_hash(key, shards):
    shard, next_shard = -1, 0
    while next_shard < shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(7)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = make_df(spark, "key long", [(key,) for key in keys])
    hashed_df = keys_df.select("key", *(jump_hash(col("key"), n) for n in shard_counts))
    assert_same_rows(
        hashed_df.collect(),
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_adding_a_shard_moves_only_its_share_of_rows(spark, sample_bucket, sample_docs):
    texts = dict(sample_docs.select("doc_id", "text").collect())
    rows = queries.shard_assignments(spark, sample_bucket).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_contiguous_slots(rows)
    for row in rows:
        raw = texts[row.doc_id].encode()
        key = xxhash.xxh64_intdigest(str(row.doc_id).encode(), 42)
        assert (row.size, row.text_crc32, row.shard) == (
            len(raw) + 8,
            zlib.crc32(raw),
            reference_jump_hash(key, 24),
        )
        assert row.grown_shard in (row.shard, 24)
    assert 0.5 / 25 < sum(row.grown_shard == 24 for row in rows) / len(rows) < 1.5 / 25


def test_assigns_a_slot_to_every_edge_case_row(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs.withColumn("shard", lit("stale")), 3, runs=2)
    assert_contiguous_slots(sharded_df.collect())
    assert_columns_preserved(sharded_df.drop("shard", "slot"), odd_docs)
    assert_same_rows(sharded_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS)
    assert assign_shards(no_docs, 3).collect() == []


def test_same_key_rows_are_colocated_and_slots_are_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "greatest(id % 30, 10) AS source")
    first, second = (
        assign_shards(df.repartition(n), 4, key="source").collect() for n in (2, 7)
    )
    assert_same_rows(first, second)
    assert_contiguous_slots(first)
    assert len({(row.source, row.shard) for row in first}) == 20


def test_duplicate_ids_are_distributed_across_slots(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "map('n', id) AS facts"
    )
    first, second = (
        assign_shards(df.repartition(n), 1).select("facts.n", "slot").collect()
        for n in (2, 7)
    )
    assert_same_rows(first, second)
    assert {row.slot // 100 for row in first if row.n % 3 == 0} == set(range(30))


def test_assign_shards_is_idempotent(spark):
    sharded_df = assign_shards(spark.range(200).toDF("doc_id"), 3)
    assert_same_rows(assign_shards(sharded_df, 3), sharded_df)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns),
        sharded_df,
    )
    for slots in (
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in data_files(tmp_path / "shards")
    ):
        assert slots == sorted(slots) and len(slots) <= 100
