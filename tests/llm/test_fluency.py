import math
from collections import Counter, defaultdict
from functools import cache

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from rollkeep.llm import queries
from rollkeep.llm.fluency import PerplexityFilter
from rollkeep.llm.kneser_ney import KneserNeyModel, estimate_discounts
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
    words,
)

TRAINING_DOCS = [(doc_id, generate_text(100 + doc_id, 200)) for doc_id in range(12)] + [
    (12, "one"),
    (13, None),
]
START, END = ("start",), ("end",)


def longest_ngrams(text, order):
    tokens = [START, *words(text), END]
    return [
        tuple(tokens[max(0, end - order) : end]) for end in range(2, len(tokens) + 1)
    ]


def build_reference_model(order, training_rows=TRAINING_DOCS):
    """Build a recursive, pure-Python interpolated Kneser-Ney model following Chen and Goodman."""
    counts = Counter(
        ngram for _, text in training_rows for ngram in longest_ngrams(text, order)
    )
    for length in range(order, 1, -1):
        counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
    histograms = {
        n: Counter(count for ngram, count in counts.items() if len(ngram) == n)
        for n in range(1, order + 1)
    }
    discounts = {
        length: estimate_discounts(histogram)
        for length, histogram in histograms.items()
    }
    successors = defaultdict(dict)
    for ngram, count in counts.items():
        successors[ngram[:-1]][ngram[-1]] = (
            count,
            discounts[len(ngram)][min(count, 3) - 1],
        )

    @cache
    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(successors[()]) + 1)
        )
        if ngram[:-1] not in successors:
            return lower_order_prob
        total, total_discount = map(sum, zip(*successors[ngram[:-1]].values()))
        count, discount = successors[ngram[:-1]].get(ngram[-1], (0, 0))
        return (count - discount + total_discount * lower_order_prob) / total

    return probability, [*successors[()], "never seen"]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert estimate_discounts({}) == estimate_discounts({1: 7}) == [0.5, 1.0, 1.5]


def test_reference_model_probabilities_sum_to_one():
    probability, vocabulary = build_reference_model(3)
    for context in [(START,), ("ka", "ka"), ("unknown", "ka")]:
        assert sum(
            probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, hot_keys", [(1, 10**6), (3, 100), (4, 0)])
def test_perplexity_matches_reference_model(spark, odd_docs, order, hot_keys):
    probability, _ = build_reference_model(order)
    ngrams_by_doc = {row: longest_ngrams(row[1], order) for row in EDGE_CASE_DOCUMENTS}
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
    scores = KneserNeyModel.train(documents(spark, TRAINING_DOCS), order).score(
        odd_docs, hot_keys
    )
    assert_same_rows(scores.select("doc_id", "n_tokens", "perplexity"), expected)


def test_quantile_threshold_is_computed_per_language(spark):
    scores = [("en", 10.0**power) for power in (1, 2, 3, 4, 5)] + [(None, 10.0)] * 4
    limits = PerplexityFilter(quantile=0.75, slack=2).limits(
        make_df(spark, "lang string, perplexity double", scores)
    )
    assert_same_rows(limits, [("en", 10 ** (4 + 2 / 5**0.5)), (None, 100.0)])


def test_threshold_is_floored_at_median_for_short_trusted_texts(spark):
    scores = make_df(
        spark,
        "lang string, perplexity double",
        [("en", 10.0), ("en", 100.0), ("en", 1000.0)],
    )
    assert_same_rows(
        PerplexityFilter(slack=0).limits(scores, allowance=50.0), [("en", 100.0)]
    )


def judge(spark, trusted, untrusted=(), **filter_kwargs):
    """Classify single-language documents with a unigram model and return the result rows keyed by ``doc_id``."""
    docs = documents(spark, [*trusted, *untrusted]).withColumn("lang", lit("en"))
    results = PerplexityFilter(order=1, **filter_kwargs).classify(
        docs, documents(spark, trusted)
    )
    return {row.doc_id: row for row in results.collect()}


def test_threshold_ignores_duplicates_and_is_higher_for_short_texts(spark):
    trusted = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
    duplicates = [(100 + i, trusted[i % 4][1]) for i in range(200)]
    # Synthetic out-of-vocabulary texts, one short and one long.
    oov_rows = [(-1, "quux frob"), (-2, " ".join(f"quux{i}" for i in range(400)))]
    baseline, duplicated = (
        judge(spark, rows, oov_rows, quantile=0.5)
        for rows in (trusted, trusted + duplicates)
    )
    assert all(
        duplicated[doc_id].max_perplexity == pytest.approx(row.max_perplexity)
        for doc_id, row in baseline.items()
    )
    assert baseline[-1].max_perplexity / baseline[-2].max_perplexity == pytest.approx(
        10 ** (3 / 3**0.5 - 3 / 401**0.5)
    )
    assert baseline[-1].perplexity > baseline[-2].max_perplexity
    assert baseline[-1].kept and not baseline[-2].kept


def test_all_trusted_texts_are_used_for_training_and_calibration(spark):
    trusted = [
        (doc_id, f"{generate_text(doc_id, 8)} own{doc_id}") for doc_id in range(1200)
    ] + [(1200, generate_text(0, 30_000))]
    assert len(trusted[-1][1]) > 100_000
    fold_by_text = {
        text: xxhash.xxh64_intdigest(text.encode(), 42) % 2 for _, text in trusted
    }
    models = [
        build_reference_model(
            1, [row for row in trusted if fold_by_text[row[1]] == fold]
        )[0]
        for fold in (0, 1)
    ]

    def compute_perplexity(text):
        out_of_fold_models = [
            model for fold, model in enumerate(models) if fold != fold_by_text.get(text)
        ]
        log_probs = [
            math.log(model(ngram))
            for model in out_of_fold_models
            for ngram in longest_ngrams(text, 1)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))

    untrusted = [(-1, " ".join(f"own{i}" for i in range(1200))), (-2, trusted[5][1])]
    expected = {
        doc_id: compute_perplexity(text) for doc_id, text in trusted + untrusted
    }
    results = judge(spark, trusted, untrusted, quantile=0.5, length_slack=0.0)
    assert {doc_id: row.perplexity for doc_id, row in results.items()} == pytest.approx(
        expected
    )
    log_median = (
        math.ceil(
            1000 * math.log10(sorted(expected[doc_id] for doc_id, _ in trusted)[600])
        )
        / 1000
    )
    assert results[-1].max_perplexity == pytest.approx(
        10 ** (log_median + 1.5 / 1201**0.5)
    )


def test_single_trusted_text_trains_model_but_sets_no_threshold(spark):
    results = judge(spark, [(1, generate_text(1, 200))], [(2, generate_text(2, 200))])
    assert 1 < results[1].perplexity < results[2].perplexity
    assert [(row.max_perplexity, row.kept) for row in results.values()] == [
        (None, True)
    ] * 2


def test_texts_over_training_size_limit_are_scored_but_not_trained_on(spark):
    results = judge(
        spark,
        [(doc_id, generate_text(doc_id, 200)) for doc_id in range(10)],
        training_text_bytes=100,
    )
    assert [(row.n_tokens, row.perplexity, row.kept) for row in results.values()] == [
        (201, 1.0, True)
    ] * 10


def test_trusted_ids_excludes_documents_with_any_bad_label(spark, tmp_path):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
    ]
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(queries.trusted_ids(spark, str(tmp_path)), [(1,), (2,)])


def test_keeps_held_out_good_documents_and_drops_most_low_quality(
    spark, sample_bucket, sample_docs, quality_labels
):
    trusted = queries.trusted_ids(spark, sample_bucket).where(col("doc_id") % 3 != 0)
    kept_by_id = dict(
        PerplexityFilter()
        .classify(sample_docs, trusted)
        .select("doc_id", "kept")
        .collect()
    )
    good_kept = [
        kept_by_id[doc_id]
        for doc_id, quality in quality_labels.items()
        if quality and doc_id % 3 == 0
    ]
    bad_kept = [
        kept_by_id[doc_id] for doc_id, quality in quality_labels.items() if not quality
    ]
    assert len(kept_by_id) == sample_docs.count()
    assert sum(good_kept) >= 0.97 * len(good_kept) and sum(bad_kept) <= 0.4 * len(
        bad_kept
    )


def test_empty_trusted_set_drops_only_blank_documents(odd_docs, no_docs):
    filtered_docs = PerplexityFilter(order=2).keep(odd_docs, no_docs)
    assert_columns_preserved(filtered_docs, odd_docs)
    assert_same_rows(
        filtered_docs.select("doc_id", "text"),
        [row for row in EDGE_CASE_DOCUMENTS if words(row[1])],
    )
