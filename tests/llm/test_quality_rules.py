import random
from collections import Counter

import pytest

from rollkeep.llm import queries
from rollkeep.llm.label_model import LabelModel
from rollkeep.llm.quality_rules import RuleFilter, measure
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_sentences(count):
    rng = random.Random(10)
    nouns = ["".join(rng.choices("aeilnst", k=7)) for _ in range(2 * count)]
    return [
        f"the {first} of {second}." for first, second in zip(nouns[::2], nouns[1::2])
    ]


def test_counts_match_reference_for_edge_case_and_random_texts(spark, no_docs):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices(["a ", "A ", "b\n", "# ", "\n"], k=rng.randrange(90)))
        for _ in range(300)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(["a a a", "a a a a", "a b", *texts])]
    classified_df = RuleFilter().classify(documents(spark, rows))
    assert_same_rows(
        classified_df.select(*COUNT_COLUMNS),
        [compute_reference_counts(*row) for row in rows],
    )
    assert RuleFilter().keep(no_docs).collect() == []


def test_measure_computes_line_word_and_letter_counts(spark):
    metrics = measure(
        documents(spark, [(1, "the Été, of 42 | LOUD!! 漢字\n\nend.")])
    ).first()
    assert (metrics.n_lines, metrics.n_plain_words) == (2, 5)
    assert (metrics.n_small_letters, metrics.n_function_words) == (12, 2)


def test_expectation_maximisation_recovers_known_accuracies():
    rng = random.Random(12)
    accuracies = (0.95, 0.85, 0.7, 0.6)

    def sample_votes(label):
        return tuple(
            0 if rng.random() < 0.3 else label if rng.random() < prob else -label
            for prob in accuracies
        )

    model = LabelModel.fit(
        Counter(sample_votes(rng.choice([1, -1])) for _ in range(50_000)).items(), 4
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.posterior((1, 0, -1, -1)) > 0.5 == model.posterior((0, 0, 0, 0))


def test_filter_tolerates_one_failed_rule_but_not_multiple(spark):
    text = " ".join(generate_sentences(30))
    rows = [
        (1, text),
        (2, text + "\nagain" * 3),
        (3, text.replace(" ", "### ")),
        (4, " ".join(generate_sentences(12))),
    ]
    docs = documents(spark, rows)
    assert -1 in RuleFilter().classify(docs).where("doc_id = 2").first().votes
    filtered_df = RuleFilter().keep(docs)
    assert_columns_preserved(filtered_df, docs)
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[:2])


def test_rule_verdicts_agree_with_held_out_labels(
    spark, sample_bucket, sample_docs, quality_labels
):
    report = queries.rule_verdicts(spark, sample_bucket).collect()
    expected = [
        compute_reference_counts(*row)
        for row in sample_docs.select("doc_id", "text").collect()
    ]
    assert_same_rows([row[:7] for row in report], expected)
    assert not any(row.kept and row.base_failed for row in report)
    labelled_rows = [
        row for row in report if row.doc_id in quality_labels and not row.base_failed
    ]
    matches = [row.kept == bool(quality_labels[row.doc_id]) for row in labelled_rows]
    assert sum(matches) >= 0.98 * len(matches)
