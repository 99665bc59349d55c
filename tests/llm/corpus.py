"""Small synthetic test corpora and pure-Python text normalization and tokenization helpers."""

import random
import re

from pyspark.sql.functions import col, lit, when

from tests.helpers import make_df

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "identity key score kept words spans start length window digest fingerprint first root votes perplexity "
    "text_hash n_words run before winner part place of"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 300) -> str:
    """Generate text from short synthetic words with Zipf-distributed frequencies."""
    syllables = ["ka", "lo", "mi", "su", "té", "ran", "vo"]
    vocabulary = [
        "".join(syllables[n // 7**pos % 7] for pos in range(1 + n % 4))
        for n in range(vocab_size)
    ]
    return " ".join(
        random.Random(seed).choices(
            vocabulary, [1 / (rank + 1) for rank in range(vocab_size)], k=n_words
        )
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, "  leading and trailing space \n"),
    (
        7,
        "ÉCOLE École école İ ΣΑΣ K no\u00a0break em\u2003space next\x85line unit\x1fseparator",
    ),
    (8, "nul\x00byte 😀 漢字かな e\u0301 ▁under▁ <s> </s> <unk> <0x41> \ufeff\ufffd"),
    (9, "a b c a b c a b c\nsame line\nsame line\n\n\nsame line "),
    (10, generate_text(1, 60)),
    (10, generate_text(1, 60)),
    (10, generate_text(2, 70)),
    (11, generate_text(1, 60)),
    (None, generate_text(3, 80)),
    (None, None),
    (-5, "x" * 50_000),
    (2**63 - 1, generate_text(4, 30_000)),
]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs, adding ``lang`` and the ``CONFLICTING_COLUMNS``."""
    docs = make_df(spark, "doc_id long, text string", rows)
    extra_columns = {
        "lang": when(col("doc_id") % 4 != 0, "en"),
        **{name: lit("theirs") for name in CONFLICTING_COLUMNS},
    }
    return docs.withColumns(extra_columns)


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_columns_preserved(result, docs) -> None:
    assert result.dtypes == docs.dtypes
    assert all(
        row[name] == "theirs"
        for row in result.select(*CONFLICTING_COLUMNS).distinct().collect()
        for name in CONFLICTING_COLUMNS
    )
