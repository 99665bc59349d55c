import math
import random
from contextlib import nullcontext
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rollkeep import scratch
from rollkeep.llm import blocks, kneser_ney
from rollkeep.llm.kneser_ney import KneserNeyModel
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, words
from tests.llm.test_fluency import TRAINING_DOCS, longest_ngrams, build_reference_model


@pytest.fixture
def shuffled_by_step(spark, monkeypatch):
    """Record shuffle bytes written per materialized step, with eager cleanup disabled so the files can be measured."""
    manager = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]
    save = scratch._save_and_read
    sizes = []

    def get_shuffle_file_sizes():
        file_sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            try:
                file_sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
        return file_sizes

    def save_and_measure(*args):
        existing_files = get_shuffle_file_sizes()
        saved_df = save(*args)
        sizes.append(
            sum(
                size
                for file, size in get_shuffle_file_sizes().items()
                if file not in existing_files
            )
        )
        return saved_df

    monkeypatch.setattr(kneser_ney, "prompt_shuffle_cleanup", nullcontext)
    monkeypatch.setattr(scratch, "_save_and_read", save_and_measure)
    return sizes


def test_waves_match_reference_perplexities_with_bounded_shuffles(
    spark, monkeypatch, shuffled_by_step
):
    # Synthetic data: random words, so nearly every n-gram is unique.
    rng = random.Random(0)
    random_docs = [
        (100 + i, " ".join(f"w{rng.randrange(500)}" for _ in range(1000)))
        for i in range(40)
    ]
    training = TRAINING_DOCS + random_docs
    rows = EDGE_CASE_DOCUMENTS + random_docs[:10]
    probability, _ = build_reference_model(3, training)
    ngrams_by_doc = {row: longest_ngrams(row[1], 3) for row in rows}
    expected = [
        (
            doc_id,
            len(ngrams),
            math.exp(
                -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)
            ),
        )
        for (doc_id, _), ngrams in ngrams_by_doc.items()
    ]
    monkeypatch.setattr(blocks, "SHARD_RECORDS", 5000)
    monkeypatch.setattr(blocks, "_WAVE_SHARDS", 1)
    scores = KneserNeyModel.train(documents(spark, training).coalesce(2)).score(
        documents(spark, rows).coalesce(2), 50
    )
    assert_same_rows(scores.select("doc_id", "n_tokens", "perplexity"), expected)
    # Shuffling all trigrams at once, as three hashes each, would take 24 bytes per word.
    assert (
        0 < max(shuffled_by_step) < 20 * sum(len(words(text)) for _, text in training)
    )


@pytest.mark.parametrize("n_records", [0, 1, 5 * 10**6, 7 * 10**6, 10**9])
def test_each_key_maps_to_exactly_one_wave_and_shard(n_records):
    waves, n_shards = blocks.plan_waves_and_shards(n_records)
    assert len(waves) * n_shards * blocks.SHARD_RECORDS >= n_records
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, 1000), np.ravel(waves)
    )
    dtype, seen_keys = np.dtype([("key", "i8")]), []
    for wave in waves:
        wave_keys = keys[blocks.indices_in_wave(keys, wave)]
        for row in blocks.pack_blocks(
            blocks.make_records(dtype, wave_keys), wave_keys, n_shards
        ).to_pylist():
            shard_keys = blocks.unpack_blocks([pa.array([row["block"], None])], dtype)[
                "key"
            ]
            assert (
                set(blocks.hash_bucket(shard_keys, n_shards)) == {row["shard"]}
                and row["shard"] < n_shards
            )
            seen_keys.extend(shard_keys)
    assert sorted(seen_keys) == sorted(keys)


def test_token_hashes_match_only_for_equal_tokens():
    # Synthetic data: words that differ in one byte, in trailing zero bytes, or in the order of their halves.
    tokens = [
        stem * size + suffix
        for stem in "a\x00"
        for size in range(26)
        for suffix in ("b", "\x00", "é")
    ]
    tokens = sorted({*tokens, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8})
    hashes, offsets = kneser_ney._hash_tokens(
        pa.array([" ".join(tokens), "", "\t\r\n".join(tokens) + "\x0b\x0c"])
    )
    first, empty, second = (
        list(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])
    )
    assert len(set(first)) == len(tokens) + 2
    assert first == second and empty == [first[0], first[-1]]


def test_quality_stage_never_shuffles_full_model_at_once(
    spark, tmp_path, monkeypatch, shuffled_by_step
):
    # Synthetic data: random-word documents labelled as good, plus one made of out-of-vocabulary words.
    rng = random.Random(1)
    good_docs = [
        (i, " ".join(f"w{rng.randrange(500)}" for _ in range(1000))) for i in range(40)
    ]
    docs = documents(
        spark, [*good_docs, (-1, " ".join(f"quux{i}" for i in range(1000)))]
    ).coalesce(2)
    labels = spark.range(len(good_docs)).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(blocks, "SHARD_RECORDS", 4000)
    monkeypatch.setattr(blocks, "_WAVE_SHARDS", 1)
    filtered_df = corpus_pipeline.keep_fluent(spark, docs, str(tmp_path))
    assert_same_rows(filtered_df.select("doc_id", "text"), good_docs)
    # Each fold has half the words, and its model has two keys per word. A key and its weight take 16 bytes.
    assert (
        0 < max(shuffled_by_step) < 12 * sum(len(words(text)) for _, text in good_docs)
    )
