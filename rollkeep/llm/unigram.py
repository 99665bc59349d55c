"""A unigram model, used as the baseline for evaluating stronger language models."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from rollkeep.llm.batches import split_words_with_eos
from rollkeep.llm.count_tables import MAX_HOT_KEYS, count_keys, sum_weights
from rollkeep.llm.text import DOC_KEY_COLUMNS
from rollkeep.scratch import materialize


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return split_words_with_eos(pc.ascii_lower(texts)).cast(pa.list_(pa.binary()))


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    alpha: float = 0.5,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Score documents with a unigram model trained on ``train_docs``, using additive smoothing.

    ``alpha`` is added to each token count and to one shared out-of-vocabulary count. Tokens are the words
    with A-Z lowercased, plus an EOS token. Empty or null text has only the EOS token.

    Returns one row per distinct document: ``DOC_KEY_COLUMNS``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` and ``base_score`` (log10 probability).
    """
    counts = materialize(count_keys(train_docs, _tokenize, "binary"), "word-counts")
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("frequency"), lit(0)), count("*")
    ).first()
    oov_log_prob = math.log10(alpha / (total_tokens + alpha * (vocab_size + 1)))
    weights = counts.withColumns(
        {"known": lit(1.0), "gain": log10(col("frequency") / alpha + 1)}
    )
    return sum_weights(
        docs.select("doc_id", "text"), _tokenize, weights, hot_keys
    ).select(
        *DOC_KEY_COLUMNS,
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("gain") + oov_log_prob * col("n_keys")).alias("base_score"),
    )
