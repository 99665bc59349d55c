import math
import zlib
from collections import Counter, defaultdict

import pytest

from rollkeep.llm import queries
from rollkeep.llm.ppm import PpmModel, adaptive_scores
from rollkeep.llm.unigram import unigram_scores
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, lower, generate_text, words

TRAINING_DOCS = [(doc_id, generate_text(100 + doc_id, 150)) for doc_id in range(8)] + [
    (8, "One one\nwords"),
    (9, None),
]


def context_symbol_pairs(text, order):
    data = b"\xff" * order + (text or "").encode() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def update_trie(trie, context, symbol):
    for start in range(len(context) + 1):
        trie[context[start:]][symbol] += 1
        if trie[context[start:]][symbol] > 1:
            break


def build_reference_ppm(training_texts, order, trie=None):
    """Build a byte-level reference PPM model with update exclusion and symbol exclusion."""
    trie = defaultdict(Counter) if trie is None else trie
    for text in training_texts:
        for pair in context_symbol_pairs(text, order):
            update_trie(trie, *pair)

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (trie.get(context[start:]) for start in range(order + 1))
        ):
            total = len(counts) + sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return probability


def test_reference_ppm_probabilities_sum_to_one():
    probability = build_reference_ppm([text for _, text in TRAINING_DOCS], 3)
    for context in (b" ka", b"zzo", b"???"):
        assert sum(
            probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, normalize, hot_keys",
    [(0, False, 10**6), (2, False, 0), (4, True, 200), (6, False, 50)],
)
def test_ppm_matches_reference_model(spark, odd_docs, order, normalize, hot_keys):
    def preprocess(text):
        return " ".join(words(lower(text))) if normalize else text

    probability = build_reference_ppm(
        [preprocess(text) for _, text in TRAINING_DOCS], order
    )
    pair_counts = {
        row: Counter(context_symbol_pairs(preprocess(row[1]), order))
        for row in EDGE_CASE_DOCUMENTS
    }
    expected = [
        (
            doc_id,
            counts.total(),
            sum(n * math.log10(probability(*pair)) for pair, n in counts.items()),
        )
        for (doc_id, _), counts in pair_counts.items()
    ]
    model = PpmModel.train(documents(spark, TRAINING_DOCS), order, normalize)
    assert_same_rows(
        model.score(odd_docs, hot_keys).select("doc_id", "n_symbols", "score"), expected
    )


def test_untrained_model_scores_eight_bits_per_symbol(spark, no_docs):
    model = PpmModel.train(no_docs)
    assert_same_rows(
        model.score(documents(spark, [(1, "héllo")])).select(
            "n_symbols", "bits_per_symbol"
        ),
        [(7, 8.0)],
    )
    assert model.score(no_docs).collect() == []


@pytest.mark.parametrize("order", [0, 3])
def test_adaptive_ppm_matches_reference_model(odd_docs, order):
    def score_text(text):
        trie = defaultdict(Counter)
        pairs = context_symbol_pairs(text, order)
        score = 0.0
        probability = build_reference_ppm([], order, trie)
        for pair in pairs:
            score += math.log10(probability(*pair))
            update_trie(trie, *pair)
        return len(pairs), score

    expected = [(doc_id, *score_text(text)) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        adaptive_scores(odd_docs, order).select("doc_id", "n_symbols", "score"),
        expected,
    )


def test_adaptive_scores_distinguish_repetitive_text_from_prose(spark, no_docs):
    docs = documents(
        spark,
        [(1, None), (2, "aa"), (3, "over and " * 300), (4, generate_text(5, 400))],
    )
    bits = dict(adaptive_scores(docs).select("doc_id", "bits_per_symbol").collect())
    # In "aa", the bytes have probabilities 1/256 and 1/2. The end marker escapes twice, then has probability 1/255.
    assert [bits[1], 3 * bits[2]] == pytest.approx([8, 8 + 1 + 1 + 0 + math.log2(255)])
    assert bits[3] < 0.2 < 1 < bits[4]
    assert adaptive_scores(no_docs).collect() == []


def word_frequency_scores(rows, training_rows):
    counts = Counter(
        token for _, text in training_rows for token in [*words(lower(text)), None]
    )
    total = counts.total()
    for doc_id, text in set(rows):
        tokens = [*words(lower(text)), None]
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.mark.parametrize(
    "training, hot_keys", [(TRAINING_DOCS, 20), (EDGE_CASE_DOCUMENTS, 10**6), ([], 20)]
)
def test_unigram_scores_match_reference_model(spark, odd_docs, training, hot_keys):
    scores = unigram_scores(odd_docs, documents(spark, training), hot_keys=hot_keys)
    assert_same_rows(
        scores.drop("text_hash"), word_frequency_scores(EDGE_CASE_DOCUMENTS, training)
    )


def test_report_excludes_held_out_split_from_training(
    spark, sample_bucket, sample_docs
):
    rows = [tuple(row) for row in sample_docs.select("doc_id", "text").collect()]
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    report = queries.language_model_scores(spark, sample_bucket).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in report],
        word_frequency_scores(rows, training_rows),
    )
    assert {row.doc_id for row in report if not row.held_out} == {
        doc_id for doc_id, _ in training_rows
    }
    train_bits, test_bits = (
        sorted(row.bits_per_symbol for row in report if row.held_out == held_out)
        for held_out in (False, True)
    )
    assert train_bits[len(train_bits) // 2] < test_bits[len(test_bits) // 2] < 3
