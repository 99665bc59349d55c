"""Filter documents by weighted rule votes, so that one outlier metric doesn't reject an otherwise good text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from rollkeep.functions.values import all_of
from rollkeep.llm.label_model import LabelModel, vote
from rollkeep.llm.text import (
    identity,
    let,
    text_or_empty,
    exclude_documents,
    split_words,
)
from rollkeep.scratch import materialize

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on be by "
    "der die das und den von zu mit ist nicht ein eine auf "
    "de la le les et des un une du en que qui est dans "
    "el los las y del se por con una para"
).split()


@dataclass(frozen=True)
class Rule:
    """Votes on the ratio ``measure / per``: yes within ``good``, no outside ``tolerable``, and abstains otherwise."""

    measure: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        ratio = try_divide(self.measure, self.per)
        return vote(yes=ratio.between(*self.good), no=~ratio.between(*self.tolerable))


RULES = {
    "word_length": Rule("word_chars", "n_words", good=(3.8, 7), tolerable=(3, 10)),
    "symbols": Rule("n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    "plain_words": Rule("n_plain_words", "n_words", good=(0.9, 1), tolerable=(0.7, 1)),
    "small_letters": Rule(
        "n_small_letters", "word_chars", good=(0.88, 1), tolerable=(0.7, 1)
    ),
    "function_words": Rule(
        "n_function_words", "n_words", good=(0.15, 0.6), tolerable=(0.05, 0.7)
    ),
    "repeated_lines": Rule("n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.3)),
    "repeated_phrases": Rule(
        "n_repeat_words", "n_words", good=(0, 0.2), tolerable=(0, 0.4)
    ),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = size(words) - 2
    trigrams = arrays_zip(
        *(F.slice(words, start, n_trigrams) for start in (1, 2, 3)),
        sequence(lit(1), n_trigrams),
    )
    typed_trigrams = trigrams.cast(
        "array<struct<first: string, second: string, third: string, start: int>>"
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            return all_of(
                sorted_trigrams[i][field] == sorted_trigrams[i - 1][field]
                for field in ("third", "second", "first")
            )

        def get_word_positions(i: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[i - lag]["start"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            )

        duplicate_indices = F.filter(sequence(lit(1), n_trigrams - 1), equals_previous)
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(
        n_trigrams > 1, let(sort_array(typed_trigrams), count_covered_words)
    ).otherwise(0)


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    joined_words = array_join(words, "")
    metrics = {
        "n_words": size(words),
        "word_chars": length(joined_words),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        # A plain word ends in a letter and at most one punctuation mark. Caseless scripts count as lowercase.
        "n_plain_words": size(words)
        - count_matches(r"[^\p{L}\p{M}\s](?!\S)(?<![\p{L}\p{M}]\p{P})"),
        "n_small_letters": length(
            regexp_replace(joined_words, r"[^\p{Ll}\p{Lo}\p{M}]+", "")
        ),
        "n_function_words": size(
            F.filter(words, lambda word: word.isin(_FUNCTION_WORDS))
        ),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def measure(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and text metrics for each row of ``docs``, without a shuffle.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank lines), ``n_dup_lines``
    (duplicates of an earlier line), ``n_repeat_words`` (words in a repeated trigram), ``n_plain_words``,
    ``n_small_letters`` and ``n_function_words``. All are 0 for empty or null text.
    """

    def measure_text(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            split_words(text),
            lambda words: let(
                lines, lambda bound_lines: _compute_metrics(text, words, bound_lines)
            ),
        )

    return docs.select(*identity(), inline(array(let(text_or_empty(), measure_text))))


@dataclass(frozen=True)
class RuleFilter:
    """Weights each rule's vote by its accuracy, estimated without labels from all input documents.

    Two hard thresholds apply regardless of the votes: a document needs at least ``min_words`` words, with
    at most ``max_repeat_percent`` percent of them in repeated trigrams.
    """

    rules: Mapping[str, Rule] | None = None
    min_probability: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def _votes(self) -> Column:
        return array(*(rule.vote() for rule in (self.rules or RULES).values()))

    def fit(self, metrics: DataFrame) -> LabelModel:
        """Estimate the rule accuracies, in rule order, from the output of ``measure``."""
        return LabelModel.fit(
            metrics.groupBy(self._votes()).count().collect(), len(self.rules or RULES)
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return the output of ``measure`` with ``base_failed``, ``votes``, ``probability`` and ``kept`` added.

        ``base_failed`` flags a hard threshold violation, which includes empty and null texts. Duplicate rows are
        preserved. ``min_probability`` is inclusive.
        """
        metrics = materialize(measure(docs), "text-measures")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (
            metrics.withColumn(
                "base_failed", (col("n_words") < self.min_words) | is_repetitive
            )
            .withColumn("votes", self._votes())
            .withColumn("probability", self.fit(metrics).probability(col("votes")))
            .withColumn(
                "kept",
                ~col("base_failed") & (col("probability") >= self.min_probability),
            )
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that ``classify`` marks as ``kept``, unchanged."""
        return exclude_documents(docs, self.classify(docs).where("NOT kept"))
