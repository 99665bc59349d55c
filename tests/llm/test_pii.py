"""Tests for PII detection and redaction. All names, addresses, numbers and keys here are synthetic."""

import hashlib
import random
import re

import pytest

from rollkeep.llm import queries
from rollkeep.llm.pii import PiiModel
from rollkeep.llm.pii_labelers import LABELERS
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_columns_preserved, documents


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTIONS = {
    "😀 write to é.a@b.example, or x@y": "😀 write to é[EMAIL], or x@y",
    "from 010.2.3.4, not 1.2.3.256": "from [IP], not 1.2.3.256",
    "4111 1111 1111 1111 but not 4111 1111 1111 1112": "[CARD] but not 4111 1111 1111 1112",
    "4111111111111111@bank.example+1 (202) 555-0143": "[EMAIL][PHONE]",
    "call 202-555-0143; part 102-555-0143": "call [LOCAL_PHONE]; part 102-555-0143",
    "SSN 219-09-9999, order 219-09-9999": "SSN [NATIONAL_ID], order 219-09-9999",
    'api_key = "9f8e7d6c5b4a39281706f5e4"': 'api_key = "[SECRET]"',
    "commit 9f8e7d6c5b4a39281706f5e4": "commit 9f8e7d6c5b4a39281706f5e4",
    "Contact María García or Dr. Ixchel Quispe.": "Contact [NAME] or Dr. [NAME].",
    "the General Public License, in Lower Saxony": "the General Public License, in Lower Saxony",
    None: None,
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(documents(spark, list(enumerate(REDACTIONS))))


def test_rule_based_spans_match_reference_on_random_text(spark, model):
    rng = random.Random(3)
    fragments = [
        *"@.+- ()a_é😀\n",
        *"0 25 256 1.2 .3.4 a@b.c 4111111111111111 0000 +1 99999999999".split(),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    for doc_id, spans in model.find(documents(spark, list(enumerate(texts)))).collect():
        assert [span[:3] for span in spans if span.proven] == find_reference_spans(
            texts[doc_id]
        ), texts[doc_id]


def test_classifier_adds_spans_without_false_positives(spark, model):
    docs = documents(spark, list(enumerate(REDACTIONS)))
    assert_same_rows(
        model.redact(docs).select("doc_id", "text"), enumerate(REDACTIONS.values())
    )


def test_long_runs_and_many_spans_do_not_overflow_stack(spark, model):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    expected = [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]
    docs = documents(spark, list(enumerate(texts)))
    assert_same_rows(model.redact(docs).select("doc_id", "text"), enumerate(expected))


def test_edge_case_documents_without_pii_are_unchanged(odd_docs, no_docs):
    model = PiiModel.fit(no_docs)
    assert_columns_preserved(model.redact(odd_docs), odd_docs)
    assert_same_rows(
        model.redact(odd_docs).select("doc_id", "text"), EDGE_CASE_DOCUMENTS
    )
    assert model.find(no_docs).collect() == []


def test_labeler_that_disagrees_with_others_is_downweighted(spark):
    texts = ["at Paul Paul Street", "Mr Ixchel Smith said so"] * 100
    fitted_model = PiiModel.fit(documents(spark, list(enumerate(texts))))
    accuracies = dict(zip(LABELERS, fitted_model.labelers.accuracies))
    assert (
        accuracies["gazetteer: listed start"] < 0.6
        and accuracies["gazetteer: listed end"] > 0.95
    )
    detections = fitted_model.find(
        documents(spark, [(1, "by Paul Quispe"), (2, "by Ixchel Smith")])
    ).collect()
    assert {row.doc_id: len(row.spans) for row in detections} == {1: 0, 2: 1}


def test_report_counts_and_hashes_rule_based_spans(spark, sample_bucket, sample_docs):
    texts = dict(sample_docs.select("doc_id", "text").collect())
    report = queries.personal_data_spans(spark, sample_bucket).collect()
    assert len(report) == len(texts)
    for row in report:
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert bool(row.spans) <= bool(re.search("[0-9]", texts[row.doc_id]))
    assert any("secret" in row.spans for row in report)
