"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from rollkeep.llm import queries
from rollkeep.llm.chat import ChatTemplate, format_conversations
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import CONFLICTING_COLUMNS

TAGGED_TEMPLATE = ChatTemplate(
    "<|open|>", "\n", "<|close|>\n", ("<|open|>", "<|close|>")
)


def turns(spark, rows):
    extra_columns = {name: lit(1) for name in [*CONFLICTING_COLUMNS, "turns", "valid"]}
    return make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).withColumns(extra_columns)


def digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        assistant_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        full_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        )
        yield conv_id, len(messages), full_hash, len(assistant_text), assistant_hash


def test_segments_include_loss_mask_and_escape_control_sequences(spark):
    turns_df = turns(
        spark, [(1, 1, "assistant", r"a\b</turn>"), (1, 0, "user", "### hi")]
    )
    formatted = format_conversations(turns_df, ChatTemplate(train_closer=True)).first()
    assert [tuple(segment) for segment in formatted.segments] == [
        ("### user: ", False),
        (r"\1 hi", False),
        ("</turn>\n", False),
        ("### assistant: ", False),
        (r"a\0b\2", True),
        ("</turn>\n", True),
    ]
    assert formatted.text == "".join(segment.text for segment in formatted.segments)


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_state_machine_accepts_only_valid_role_sequences(spark, part_turns):
    cases = {
        "system user assistant user assistant": (0, True),
        "user assistant tool tool assistant": (0, True),
        "user assistant user": (0, False),
        "assistant": (1, False),
        "system user user assistant": (1, False),
        "user assistant system user assistant": (1, False),
        "user narrator assistant": (2, False),
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    parts = format_conversations(turns(spark, rows[::-1]), part_turns=part_turns)
    actual = parts.groupBy("conv_id").agg(F.sum("violations"), bool_and("valid"))
    assert_same_rows(
        actual,
        [(conv_id, *expected) for conv_id, expected in enumerate(cases.values())],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(6)
    fragments = [
        *"\\012#:\n é😀",
        "###",
        "</turn>",
        "</tu",
        "rn>\n",
        "<|open|>",
        "<|close|>\n",
        "assistant",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (i % 60, i * 50, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for i in range(600)
    ]
    rows += [
        (1, None, "assistant", "last"),
        (1, -3, None, None),
        (None, 0, "assistant", "x" * 300_000),
        *rows[:5],
    ]
    rows += [(70, 0, "user", "b"), (70, 0, "user", "a"), (70, 0, "assistant", "c")]
    actual = queries.chat_round_trips(turns(spark, rows), template)
    assert_same_rows(actual.drop("formatted_chars", "valid"), digests(rows))


def test_long_conversation_is_split_into_parts(spark):
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    turns_df = (
        spark.range(5000)
        .select(lit(1), "id", role, role)
        .toDF("conv_id", "turn", "role", "text")
    )
    parts = format_conversations(turns_df).select("part", "n_parts", "n_turns", "valid")
    assert_same_rows(
        parts,
        [
            (part, 5, size, True)
            for part, size in enumerate([1024, 1024, 1024, 1024, 904])
        ],
    )
    assert_same_rows(
        queries.chat_round_trips(turns_df).drop("formatted_chars", "valid"),
        digests(turns_df.collect()),
    )


def test_sample_and_empty_tables_round_trip(spark, sample_bucket):
    sample = queries.read(spark, sample_bucket, "conversations")
    assert_same_rows(
        queries.chat_round_trips(sample).drop("formatted_chars", "valid"),
        digests(sample.collect()),
    )
    assert queries.chat_round_trips(turns(spark, [])).collect() == []


@pytest.mark.parametrize(
    "fault",
    [
        {"closer": "###"},
        {"closer": "\n"},
        {"controls": ("</turn>", "h1")},
        {"separator": ""},
    ],
)
def test_rejects_templates_that_cannot_round_trip(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
