import numpy as np
import pyarrow as pa
import pytest

from rollkeep.llm import blocks, hashed_weights


def build_shard_input(entries, requests, shard, shards):
    """Build one shard's task input: its weight table entries, followed by its lookup requests."""
    payloads = (
        records[blocks.hash_bucket(records["key"], shards) == shard].tobytes()
        for records in (entries, requests)
    )
    sum_fields = {"owner": pa.int64(), "n_keys": pa.int64(), "weight": pa.float64()}
    schema = pa.schema(
        sum_fields | {"shard": pa.int32(), "block": pa.binary(), "entries": pa.binary()}
    )
    rows = [
        {"shard": shard, name: block}
        for name, block in zip(("entries", "block"), payloads)
    ]
    return iter([pa.RecordBatch.from_pylist(rows, schema)])


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_lookup_returns_one_row_per_text_for_any_shard_count(shards):
    rng = np.random.default_rng(0)
    keys, owners = (rng.integers(-(2**63), 2**63, size) for size in (5000, 1000))
    weights = np.append(rng.normal(size=4000), np.zeros(1000))
    key_indices = rng.integers(0, len(keys), (len(owners), 100))
    entries = blocks.make_records(
        hashed_weights._WEIGHT_DTYPE, keys[:4000], weights[:4000]
    )
    requests = blocks.make_records(
        hashed_weights._REQUEST_DTYPE, keys[key_indices].ravel(), np.repeat(owners, 100)
    )

    inputs = (
        build_shard_input(entries, requests, shard, shards) for shard in range(shards)
    )
    responses = [
        batch
        for batches in inputs
        for batch in hashed_weights._serve_lookup_requests(batches, shards)
    ]
    assert sum(map(len, responses)) < len(owners)
    sharded = (
        [batch.filter(batch["shard"].to_numpy() == shard) for batch in responses]
        for shard in range(shards)
    )
    sums = pa.Table.from_batches(
        [
            batch
            for batches in sharded
            for batch in hashed_weights._sum_responses(iter(batches))
        ]
    )
    assert len(sums) == len(owners)
    expected = dict(zip(owners.tolist(), weights[key_indices].sum(axis=1)))
    assert dict(
        zip(sums["owner"].to_pylist(), sums["weight"].to_pylist())
    ) == pytest.approx(expected)


def test_weight_blocks_round_trip_per_key_range(spark):
    rng = np.random.default_rng(1)
    key_ranges = [(-(2**63), -1), (0, 2**63 - 1)]
    keys = np.append(rng.integers(-(2**63), 2**63, 50_000), np.ravel(key_ranges))
    weights = rng.normal(size=len(keys))
    frequencies = rng.integers(1, 100, len(keys)) / 2
    encoded = pa.Table.from_batches(
        list(hashed_weights.encode_weight_blocks(keys, weights, frequencies))
    )
    assert len(encoded) < 10
    expected = np.sort(
        blocks.make_records(
            hashed_weights._WEIGHT_FREQUENCY_DTYPE, keys, weights, frequencies
        )
    )
    for key_range in key_ranges:
        sharded = hashed_weights._shard_weights(
            spark.createDataFrame(encoded), expected.dtype, key_range, 3
        ).toArrow()
        actual = np.sort(blocks.unpack_blocks(sharded["block"].chunks, expected.dtype))
        assert np.array_equal(
            actual, expected[blocks.indices_in_wave(expected["key"], key_range)]
        )
