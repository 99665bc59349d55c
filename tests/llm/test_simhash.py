import random

import numpy as np
import pytest
import xxhash

from rollkeep.llm import queries
from rollkeep.llm.components import connected_components
from rollkeep.llm.simhash import SimHash
from rollkeep.llm.vantage import group_similar_fingerprints, close_pairs, shards
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    lower,
    generate_text,
    words,
)


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def all_close_pairs(values, max_distance):
    values = np.unique(values)
    high, low = np.nonzero(
        np.tril(
            np.bitwise_count((values[:, None] ^ values).view(np.uint64))
            <= max_distance,
            -1,
        )
    )
    return list(zip(values[high].tolist(), values[low].tolist()))


def find_component_roots(edges):
    components = {}
    for edge in edges:
        first, second = (components.setdefault(node, {node}) for node in edge)
        if first is not second:
            first |= second
            components.update(dict.fromkeys(second, first))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def expected_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_component_roots(all_close_pairs(np.array(fingerprints, np.uint64), 3))
    doc_ids_by_root = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        doc_ids_by_root.setdefault(roots.get(fp, fp), set()).add(doc_id)
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(doc_ids_by_root[roots.get(fp, fp)] - {None}, default=None),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def points():
    """Generate fingerprints: random pairs near the distance threshold, a dense cluster, and many sharing 32 bits."""
    rng = random.Random(4)

    def flip_bits(value, n_flips, n_bits=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(n_bits), n_flips))

    base_values = [rng.getrandbits(64) for _ in range(1200)]
    values = [
        0,
        2**63,
        2**64 - 1,
        *base_values,
        *(flip_bits(value, rng.randrange(7)) for value in base_values),
    ]
    values += [flip_bits(base_values[0], rng.randrange(6)) for _ in range(400)]
    values += [flip_bits(base_values[1], rng.randrange(3, 16), 32) for _ in range(1500)]
    return np.array(values, np.uint64).view(np.int64)


@pytest.fixture(scope="module")
def point_rows(spark, points):
    return make_df(
        spark, "fingerprint long", [(None,), *((value,) for value in points.tolist())]
    )


@pytest.mark.parametrize("distance, shard_size", [(3, 1000), (1, 10_000), (6, 3000)])
def test_close_pairs_match_brute_force(point_rows, points, distance, shard_size):
    assert_same_rows(
        close_pairs(point_rows, distance, shard_size), all_close_pairs(points, distance)
    )


def test_groups_span_shards(point_rows, points):
    assert_same_rows(
        group_similar_fingerprints(point_rows, 3, 2000),
        find_component_roots(all_close_pairs(points, 3)).items(),
    )


def test_shard_size_and_replication_are_bounded(point_rows, points):
    with shards(point_rows, 3, 1000) as sharded_df:
        sizes = [
            row["count"]
            for row in sharded_df.groupBy("half", "vantage").count().collect()
        ]
    assert max(sizes) <= 1000 and sum(sizes) < 4 * len(points)


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(5).sample(range(-500, 500), 100)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (900, 800),
        (900, 800),
    ]
    assert_same_rows(
        connected_components(make_df(spark, "high long, low long", edges)),
        find_component_roots(edges).items(),
    )


def test_edge_case_document_groups_match_reference(odd_docs, no_docs):
    groups = SimHash().groups(odd_docs).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in groups
    ]
    assert_same_rows(actual, expected_groups(EDGE_CASE_DOCUMENTS))
    assert SimHash().deduplicate(no_docs).collect() == []


def test_deduplicate_keeps_one_row_per_group(spark):
    text, other, no_id_text = (
        " ".join(f"{generate_text(seed, 1)}{seed}-{i}" for i in range(2000))
        for seed in (1, 2, 3)
    )
    rows = [
        (7, text),
        (3, text.replace("-5 ", " ")),
        (None, text),
        (5, other),
        (5, other),
    ]
    rows += [(None, no_id_text), (9, None), (8, "")]
    docs = documents(spark, rows)
    deduplicated_df = SimHash().deduplicate(docs)
    assert_columns_preserved(deduplicated_df, docs)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], rows[5], rows[7]]
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_bucket, sample_docs):
    expected = expected_groups(sample_docs.select("doc_id", "text").collect())
    assert_same_rows(queries.near_duplicate_groups(spark, sample_bucket), expected)
