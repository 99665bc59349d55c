"""A quality filter that rejects documents with much higher perplexity than trusted text in the same language."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    log10,
    octet_length,
    percentile,
    pmod,
    sqrt,
    xxhash64,
)

from rollkeep.llm.kneser_ney import KneserNeyModel, prompt_shuffle_cleanup
from rollkeep.llm.text import (
    DOC_KEY_COLUMNS,
    identity,
    text_or_empty,
    exclude_documents,
)
from rollkeep.scratch import broadcast_if_small, materialize, materialized
from rollkeep.session import union_all


def _join_language_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Join materialized statistics on ``lang``, broadcasting them if small since the join key may be highly skewed."""
    lookup = broadcast_if_small(stats.withColumnRenamed("lang", "of"))
    return df.join(lookup, col("lang").eqNullSafe(col("of")), "left").drop("of")


def _fold_id() -> Column:
    """Assign each text to one of two folds by hash, so duplicates share a fold."""
    return pmod(xxhash64(text_or_empty()), lit(2))


@dataclass(frozen=True)
class PerplexityFilter:
    """Uses all trusted texts both to train Kneser-Ney models and to calibrate per-language perplexity thresholds.

    A model underestimates perplexity on its training data, so scores are cross-fitted: the trusted texts are split
    into two folds, and each fold trains a model. A trusted text is scored by the other fold's model, and any other
    text by the geometric mean of both. The threshold is the ``quantile`` of the trusted texts' perplexities, so that
    fraction of clean text passes regardless of corpus quality. Texts are deduplicated so that a large group of
    duplicates can't bias the threshold. Training uses texts of any length, unless ``training_text_bytes`` is set.

    Estimates from small samples are noisy, so a threshold based on n texts is raised by ``slack / sqrt(n)`` in log10
    space. A document of n tokens is allowed a further ``length_slack / sqrt(n)``, so that a short text isn't rejected
    for a few rare words, and the variance of short texts doesn't raise the threshold for long ones.
    """

    order: int = 3
    quantile: float = 0.995
    slack: float = 1.5
    length_slack: float = 3.0
    training_text_bytes: int | None = None

    def _train_and_score(
        self, training_docs: DataFrame, docs: DataFrame, scores_stack: ExitStack
    ) -> DataFrame:
        """Train a model and materialize the scores of ``docs`` on ``scores_stack``, then free the much larger model."""
        with prompt_shuffle_cleanup(docs.sparkSession), ExitStack() as stack:
            texts = training_docs.select("text").distinct()
            model = KneserNeyModel.train(
                texts,
                self.order,
                lambda *args: stack.enter_context(materialized(*args)),
            )
            return scores_stack.enter_context(
                materialized(model.score(docs), "fold-perplexities")
            )

    def _cross_fit(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        """Return each document's score and ``held_out`` flag, which is always true unless only one fold has text."""
        if self.training_text_bytes is not None:
            trusted = trusted.where(
                octet_length(text_or_empty()) <= self.training_text_bytes
            )
        digest = xxhash64(text_or_empty())
        with ExitStack() as stack:
            fold_assignments = trusted.select(
                digest.alias("digest"), _fold_id().alias("fold")
            ).distinct()
            trusted_folds = stack.enter_context(
                materialized(fold_assignments, "trusted-texts")
            )
            if trusted_folds.select("fold").distinct().count() < 2:
                train_hashes = (
                    trusted.select(*identity())
                    .select("text_hash", lit(False).alias("held_out"))
                    .distinct()
                )
                scores = self._train_and_score(trusted, docs, stack).join(
                    train_hashes, "text_hash", "left"
                )
                return materialize(scores.fillna({"held_out": True}), "perplexities")
            fold_scores = []
            for fold in (0, 1):
                train_hashes = broadcast_if_small(
                    trusted_folds.where(col("fold") == fold)
                )
                held_out = docs.join(train_hashes, digest == col("digest"), "left_anti")
                fold_scores.append(
                    self._train_and_score(
                        trusted.where(_fold_id() == fold), held_out, stack
                    )
                )
            geometric_mean = exp(avg(ln("perplexity"))).alias("perplexity")
            scores = (
                union_all(fold_scores)
                .groupBy(*DOC_KEY_COLUMNS, "lang", "n_tokens")
                .agg(geometric_mean)
            )
            return materialize(scores.withColumn("held_out", lit(True)), "perplexities")

    def limits(self, scores: DataFrame, allowance: Column | float = 1.0) -> DataFrame:
        """Compute ``max_perplexity`` per ``lang``, after dividing each score by its ``allowance``.

        Allowances never lower the threshold below the unadjusted median, as they otherwise would if all texts were short.
        """

        def log_quantile(perplexity: Column, quantile: float) -> Column:
            # Rounding up to a grid leaves a few thousand distinct values, so the exact quantile needs little memory.
            return percentile(ceil(1000 * log10(perplexity)), quantile) / 1000

        raw_score = col("perplexity")
        log_limit = greatest(
            log_quantile(raw_score / allowance, self.quantile),
            log_quantile(raw_score, min(self.quantile, 0.5)),
        )
        limit = F.pow(lit(10), log_limit + self.slack / sqrt(count("*")))
        return scores.groupBy("lang").agg(limit.alias("max_perplexity"))

    def classify(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Classify documents that have a ``lang`` column. ``trusted_ids`` lists each known-good ``doc_id``.

        Returns one row per distinct document: ``DOC_KEY_COLUMNS``, ``lang``, ``n_tokens``, ``perplexity``,
        ``max_perplexity`` (the threshold for its language and length) and ``kept``. The threshold is inclusive, and
        documents without words are always rejected. Null is treated as a separate language. Languages without
        trusted documents have no threshold.
        """
        docs = docs.select("doc_id", "lang", "text")
        allowance = F.pow(lit(10), self.length_slack / sqrt("n_tokens"))
        with materialized(
            trusted_ids.select("doc_id"), "trusted-ids"
        ) as materialized_ids:
            ids = broadcast_if_small(materialized_ids)
            scores = self._cross_fit(docs, docs.join(ids, "doc_id", "left_semi"))
            held_out = scores.where("held_out").join(ids, "doc_id", "left_semi")
            deduplicated = held_out.groupBy("text_hash", "lang", "n_tokens").agg(
                F.min("perplexity").alias("perplexity")
            )
            limits = materialize(
                self.limits(deduplicated, allowance), "perplexity-limits"
            )
        scores = scores.select(*DOC_KEY_COLUMNS, "lang", "n_tokens", "perplexity")
        with_limits = _join_language_stats(scores, limits).withColumn(
            "max_perplexity", col("max_perplexity") * allowance
        )
        within_limit = coalesce(col("perplexity") <= col("max_perplexity"), lit(True))
        return with_limits.withColumn("kept", within_limit & (col("n_tokens") > 1))

    def keep(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Return the rows that pass ``classify`` unchanged, preserving duplicates."""
        return exclude_documents(
            docs, self.classify(docs, trusted_ids).where("NOT kept")
        )
