import random

import numpy as np
from pyspark.sql.functions import octet_length

from rollkeep import scratch
from rollkeep.llm import blocks
from rollkeep.llm.kneser_ney import KneserNeyModel
from tests.llm.corpus import documents


def test_pack_blocks_limits_block_size_and_preserves_order():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 500_000)
    dtype = np.dtype([("key", "i8")])
    packed = blocks.pack_blocks(blocks.make_records(dtype, keys), keys, 1)["block"]
    assert np.array_equal(blocks.unpack_blocks([packed], dtype)["key"], keys)
    assert max(map(len, packed.to_pylist())) < 300_000


def test_ngram_counts_are_stored_in_small_blocks(spark, monkeypatch):
    original_save = scratch._save_and_read
    block_sizes = []

    def record_block_sizes(*args):
        saved_df = original_save(*args)
        if "block" in saved_df.columns:
            block_sizes.extend(
                row[0] for row in saved_df.select(octet_length("block")).collect()
            )
        return saved_df

    monkeypatch.setattr(scratch, "_save_and_read", record_block_sizes)
    # Use random synthetic words so that nearly every bigram is unique.
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(f"w{rng.randrange(1000)}" for _ in range(1000)))
        for doc_id in range(50)
    ]
    KneserNeyModel.train(documents(spark, rows).coalesce(1), 2)
    assert sum(block_sizes) > 1_500_000 and max(block_sizes) < 300_000
