"""Format conversations for fine-tuning, validating role order with a state machine and building the loss mask."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lag,
    lead,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from rollkeep.llm.text import let

_ESCAPE = "\\"


def _escape_reserved(text: Column, reserved: Sequence[str]) -> Column:
    """Escape the backslash as ``\\0`` and the reserved strings as ``\\1``, ``\\2`` and so on."""
    for code, string in enumerate([_ESCAPE, *reserved]):
        text = replace(text, lit(string), lit(f"{_ESCAPE}{code}"))
    return text


def _unescape_reserved(text: Column, reserved: Sequence[str]) -> Column:
    for code, string in reversed(list(enumerate([_ESCAPE, *reserved]))):
        text = replace(text, lit(f"{_ESCAPE}{code}"), lit(string))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opener``, role, ``separator``, text, ``closer``.

    ``controls`` never appear in an escaped role or text, which prevents turn injection. Role order is validated
    by a state machine whose state is the previous role. A conversation must start with one of ``first_roles``,
    follow the transitions in ``next_roles`` and end with one of ``last_roles``. The loss mask includes the text
    of ``trained_roles``, and also their closers if ``train_closer`` is set.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>\n"
    controls: Sequence[str] = ("###", "</turn>")
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    last_roles: Sequence[str] = ("assistant",)
    trained_roles: Sequence[str] = ("assistant",)
    train_closer: bool = False

    def __post_init__(self) -> None:
        if len(self.controls) > 8 or not all(
            re.fullmatch(r"[^\\0-9]+", token) for token in self._reserved_in_roles
        ):
            raise ValueError(
                "give at most 8 controls, and no digit or backslash in them or first in the separator"
            )
        overlaps = any(
            self.closer.endswith(self.closer[:size])
            for size in range(1, len(self.closer))
        )
        if overlaps or not any(control in self.closer for control in self.controls):
            raise ValueError(
                "the closer must hold a control and must not end the way it begins"
            )

    @property
    def _reserved_in_roles(self) -> list[str]:
        return [*self.controls, self.separator[:1]]

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` is a valid transition from ``state``, which is null before the first turn."""
        allowed = when(state.isNull(), role.isin(*self.first_roles))
        for prev_role, successors in self.next_roles.items():
            allowed = allowed.when(state == prev_role, role.isin(*successors))
        return allowed.otherwise(False)

    def emit(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of segments, each a struct of ``text`` and ``loss``."""
        is_trained = role.isin(*self.trained_roles)
        header = concat(
            lit(self.opener),
            _escape_reserved(role, self._reserved_in_roles),
            lit(self.separator),
        )
        segments = [
            (header, lit(False)),
            (_escape_reserved(text, self.controls), is_trained),
            (lit(self.closer), is_trained & lit(self.train_closer)),
        ]
        return array(
            *(
                struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            )
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text of a turn's segment."""
        return _unescape_reserved(text, self.controls)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into its original turns, each a struct of ``role`` and ``text``."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.opener) + 1))
            role = substring_index(body, self.separator, 1)
            text = substr(body, length(role) + len(self.separator) + 1)
            return struct(
                _unescape_reserved(role, self._reserved_in_roles).alias("role"),
                self.unescape(text).alias("text"),
            )

        raw_turns = split(formatted, re.escape(self.closer))
        return let(
            raw_turns,
            lambda turns: transform(F.slice(turns, 1, F.size(turns) - 1), parse_turn),
        )


def _count_invalid_transitions(
    template: ChatTemplate, roles: Column, initial_state: Column
) -> Column:
    """Count invalid role transitions. An invalid role still becomes the next state."""

    def make_accumulator(state: Column, violations: Column) -> Column:
        return struct(state.alias("state"), violations.alias("violations"))

    def step(acc: Column, role: Column) -> Column:
        return make_accumulator(
            role, acc["violations"] + (~template.allows(acc["state"], role)).cast("int")
        )

    return aggregate(roles, make_accumulator(initial_state, lit(0)), step)["violations"]


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, part_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation ``part``, each covering ``part_turns`` turn numbers, so a very long
    conversation is spread across tasks and a typical one is a single row. Columns: ``conv_id``, ``part``,
    ``n_parts``, ``n_turns``, ``segments`` (``text`` and ``loss``), ``text`` (the concatenated segments),
    ``violations`` (the number of invalid role transitions) and ``valid`` (no violations and, for the last part,
    an allowed final role). Invalid conversations are still formatted.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    """
    template = template or ChatTemplate()
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    rows = turns.select(
        struct(
            "conv_id", call_function("div", turn_number, lit(part_turns)).alias("part")
        ).alias("place"),
        turn_number.alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    # Only each part's final state goes through the per-conversation window, not its text.
    conv_window = Window.partitionBy("place.conv_id")
    ordered_window = conv_window.orderBy("place.part")
    end_states = rows.groupBy("place").agg(
        F.max(struct("turn", "role"))["role"].alias("exit")
    )
    prev_end = lag("exit").over(ordered_window)
    next_end = lead("exit").over(ordered_window)
    states = end_states.withColumns(
        {
            "entry": prev_end,
            "is_last": next_end.isNull(),
            "n_parts": count("*").over(conv_window),
        }
    )
    parts = rows.groupBy("place").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    formatted = parts.join(states, "place").select(
        "place.*",
        "n_parts",
        F.size("turns").cast("long").alias("n_turns"),
        flatten(
            transform("turns", lambda turn: template.emit(turn["role"], turn["text"]))
        ).alias("segments"),
        _count_invalid_transitions(template, col("turns.role"), col("entry")).alias(
            "violations"
        ),
        (~col("is_last") | col("exit").isin(*template.last_roles)).alias("valid"),
    )
    is_valid = col("valid") & (col("violations") == 0)
    return formatted.withColumns(
        {"valid": is_valid, "text": array_join("segments.text", "")}
    )
