import random
import re

import pytest

from rollkeep.llm.decontamination import Decontaminator
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    lower,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def normalize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_window_matches(rows, items, window_size):
    windows = {}
    for item_id, text in items:
        tokens = normalize_words(text)
        for start in range(max(len(tokens) - window_size + 1, bool(tokens))):
            windows.setdefault(tokens[start : start + window_size], set()).add(item_id)
    for doc_id, text in set(rows):
        tokens = normalize_words(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in windows:
                    hits.update(range(start, start + length))
                    matched_ids |= windows[tokens[start : start + length]]
        yield doc_id, len(tokens), len(hits), sorted(matched_ids - {None}), bool(
            hits
        ) and 20 * len(hits) >= len(tokens)


@pytest.mark.parametrize("max_broadcast_windows", [1000, 0])
def test_report_matches_sliding_window_reference(spark, max_broadcast_windows):
    rng = random.Random(9)

    def make_random_text(n_words):
        return "".join(
            rng.choice("aBbÉé") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, make_random_text(rng.randrange(3, 9))) for item_id in range(12)]
    items += [
        (20, None),
        (21, " ?! "),
        (None, "ONE"),
        (22, generate_text(1, 60)),
        (22, generate_text(1, 60)),
        (23, "école İ σας"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + i, make_random_text(rng.randrange(120))) for i in range(200)),
    ]
    report = Decontaminator(
        make_df(spark, ITEM_SCHEMA, items), 5, 5, max_broadcast_windows
    ).report(documents(spark, rows))
    actual = report.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_same_rows(actual, reference_window_matches(rows, items, 5))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, "leak " + "x " * 19),
        (2, "leak " + "x " * 20),
        (2, "leak " + "x " * 20),
        (None, "Leak!"),
        (None, None),
    ]
    docs = documents(spark, rows)
    filtered_docs = Decontaminator(
        make_df(spark, ITEM_SCHEMA, [(1, "leak")])
    ).drop_documents(docs)
    assert_columns_preserved(filtered_docs, docs)
    assert_same_rows(
        filtered_docs.select("doc_id", "text"), [rows[1], rows[2], rows[4]]
    )


def test_remove_spans_preserves_surrounding_text(spark):
    cases = {
        "  Só: One, two THREE four! Then one two; one two three": "  Só: Then one two; ",
        "two three four": "",
        None: None,
    }
    docs = documents(spark, list(enumerate(cases)))
    cleaned_docs = Decontaminator(
        make_df(spark, ITEM_SCHEMA, [(1, "one two three four")]), 3
    ).remove_spans(docs)
    assert_columns_preserved(cleaned_docs, docs)
    assert_same_rows(cleaned_docs.select("doc_id", "text"), enumerate(cases.values()))


def test_handles_empty_tables(spark, odd_docs, no_docs):
    decontaminator = Decontaminator(make_df(spark, ITEM_SCHEMA, []))
    assert_same_rows(
        decontaminator.drop_documents(odd_docs).select("doc_id", "text"),
        EDGE_CASE_DOCUMENTS,
    )
    assert decontaminator.report(no_docs).collect() == []
