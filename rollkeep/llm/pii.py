"""Detect and redact PII with weak supervision, using only native Spark expressions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Expectation-
maximisation estimates each labeler's accuracy from the votes across the corpus. The posteriors serve as
soft labels for training a logistic span classifier. Texts are scanned map-side and never shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    col,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from rollkeep.llm.label_model import LabelModel, logistic, sigmoid
from rollkeep.llm.pii_labelers import PII_TYPES, LABELERS, PiiType, is_validated_pii
from rollkeep.llm.text import let, prefix_scan, text_or_empty

_CONTEXT_CHARS = 40
_PREFILTER_PATTERNS = sorted({pii_type.clue for pii_type in PII_TYPES})
# Shape features for the classifier: whether a span is quoted, follows ":" or "=", starts a sentence, or is long.
_SHAPE_PATTERNS = (
    ("before", r"""["']\z"""),
    ("before", r"[:=]\W*\z"),
    ("before", r"(?:^|[.!?]\s+)\z"),
    ("value", "^.{24}"),
)
_N_FEATURES = len(LABELERS) + len(PII_TYPES) + len(_SHAPE_PATTERNS)


def _find_matches(
    text: Column, prefilter_hits: Column, rank: int, pii_type: PiiType
) -> Column:
    """Return a struct of one PII type's matches and the text around them, or null if there are no matches."""

    def build_result(values: Column) -> Column:
        fields = {
            "rank": rank,
            "kind": pii_type.name,
            "min_length": pii_type.min_length,
            "values": values,
        }
        gaps = split(text, pii_type.pattern).alias("gaps")
        return when(
            size(values) > 0,
            struct(*(lit(value).alias(name) for name, value in fields.items()), gaps),
        )

    return when(
        prefilter_hits[_PREFILTER_PATTERNS.index(pii_type.clue)],
        let(regexp_extract_all(text, lit(pii_type.pattern), 0), build_result),
    )


def _candidate_spans(search: Column) -> Column:
    """Convert a ``_find_matches`` result to candidate spans. Offsets are cumulative sums of gap and match lengths."""
    values, gaps = search["values"], search["gaps"]

    def build_spans(ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            return struct(
                (ends[0][i] - length(value)).alias("start"),
                search["rank"].alias("rank"),
                ends[0][i].alias("end"),
                search["kind"].alias("kind"),
                value.alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                ends[1][i].alias("end_byte"),
            )

        return F.filter(
            transform(values, build_span),
            lambda span: length(span["value"]) >= search["min_length"],
        )

    def compute_end_offsets(length_fn) -> Column:
        return prefix_scan(
            transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            operator.add,
        )

    return let(
        array(compute_end_offsets(length), compute_end_offsets(octet_length)),
        build_spans,
    )


def _candidates(text: Column) -> Column:
    """Return all candidate spans in a text, sorted by start offset and then by ``PII_TYPES`` order."""
    match_results = let(
        array(*(text.rlike(pattern) for pattern in _PREFILTER_PATTERNS)),
        lambda prefilter_hits: array_compact(
            array(
                *(
                    _find_matches(text, prefilter_hits, *ranked_type)
                    for ranked_type in enumerate(PII_TYPES)
                )
            )
        ),
    )
    sorted_spans = sort_array(flatten(transform(match_results, _candidate_spans)))
    return transform(
        sorted_spans, lambda span: span.withField("proven", is_validated_pii(span))
    )


def _features(span: Column) -> Column:
    """Build a span's feature vector: labeler votes, one-hot PII type, then shape flags."""
    flags = [
        *(span["kind"] == pii_type.name for pii_type in PII_TYPES),
        *(span[field].rlike(pattern) for field, pattern in _SHAPE_PATTERNS),
    ]
    return array(
        *(labeler(span) for labeler in LABELERS.values()),
        *(flag.cast("int") for flag in flags),
    )


def _fit_logistic(
    examples: Sequence[tuple[Sequence[int], float, int]], prior_weights: Sequence[float]
) -> list[float]:
    """Fit logistic regression on (features, soft label, count) by coordinate descent, L2-regularised toward ``prior_weights``."""
    weights = list(prior_weights)
    margins = [sum(map(operator.mul, features, weights)) for features, _, _ in examples]
    rows_by_feature = [
        [(i, row[0][j], *row[1:]) for i, row in enumerate(examples) if row[0][j]]
        for j in range(len(prior_weights))
    ]
    for _ in range(100):
        for j, rows in enumerate(rows_by_feature):
            gradient = sum(
                count * value * (label - sigmoid(margins[i]))
                for i, value, label, count in rows
            )
            # The log loss has curvature at most 1/4 per example, so using that bound prevents overshooting.
            step = (gradient + prior_weights[j] - weights[j]) / (
                1 + sum(row[-1] for row in rows) / 4
            )
            weights[j] += step
            for i, value, _, _ in rows:
                margins[i] += step * value
    return weights


@dataclass(frozen=True)
class PiiModel:
    """A PII detector consisting of labeler accuracies and span classifier weights.

    Email and IP addresses, Luhn-valid card numbers and international phone numbers are always reported.
    Other candidates need a positive vote and a probability of at least ``threshold``. Rows are processed
    independently, so duplicates get identical results. Empty and null texts have no spans.
    """

    labelers: LabelModel
    weights: tuple[float, ...]
    threshold: float = 0.7

    @classmethod
    def fit(cls, docs: DataFrame, threshold: float = 0.7) -> PiiModel:
        """Fit on all candidate spans in ``docs``. Only counts per distinct feature vector are collected to the driver."""
        spans_df = docs.select(explode(let(text_or_empty(), _candidates)).alias("span"))
        feature_counts = sorted(
            spans_df.groupBy(_features(col("span")), "span.proven").count().collect()
        )
        n_labelers = len(LABELERS)
        label_model = LabelModel.fit(
            [(features[:n_labelers], count) for features, _, count in feature_counts],
            n_labelers,
        )
        examples = [
            (
                features,
                1.0 if is_validated else label_model.posterior(features[:n_labelers]),
                count,
            )
            for features, is_validated, count in feature_counts
        ]
        prior_weights = label_model.weights + [0.0] * (_N_FEATURES - n_labelers)
        return cls(
            label_model, tuple(_fit_logistic(examples, prior_weights)), threshold
        )

    def _accepted(self, text: Column) -> Column:
        def classify_span(span: Column) -> Column:
            def score_and_filter(features: Column) -> Column:
                probability = logistic(features, self.weights)
                # Require a positive labeler vote so that shape features alone never flag a span as PII.
                has_positive_vote = array_contains(
                    F.slice(features, 1, len(LABELERS)), 1
                )
                is_accepted = span["proven"] | has_positive_vote & (
                    probability >= self.threshold
                )
                return when(is_accepted, span.withField("probability", probability))

            return let(_features(span), score_and_filter)

        return array_compact(transform(_candidates(text), classify_span))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id`` and PII ``spans``, with spans sorted by start, then ``PII_TYPES`` order.

        Each span has ``kind``, ``start``, ``end`` (code point offsets, end exclusive), ``proven`` and ``probability``.
        Spans of different PII types may overlap.
        """

        def select_output_fields(span: Column) -> Column:
            return struct(
                *(
                    span[name].alias(name)
                    for name in ("kind", "start", "end", "proven", "probability")
                )
            )

        # Use a generator (explode) so that downstream filters and projections don't recompute the spans.
        spans = transform(let(text_or_empty(), self._accepted), select_output_fields)
        return docs.select("doc_id", explode(array(spans)).alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return all rows with each PII span replaced by a placeholder such as ``[EMAIL]``. Null texts stay null.

        Overlapping spans are merged and use the first span's placeholder.
        """
        redacted = let(
            text_or_empty(),
            lambda text: let(
                self._accepted(text), lambda spans: _mask_spans(text, spans)
            ),
        )
        return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with placeholders. Slices by byte, since slicing by character rescans from the start."""

    def rebuild_text(raw: Column, max_ends: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            gap_length = span["end_byte"] - octet_length(span["value"]) - max_ends[i]
            gap_text = substring(raw, max_ends[i] + 1, gap_length).cast("string")
            return when(
                gap_length >= 0,
                concat(gap_text, lit("["), upper(span["kind"]), lit("]")),
            )

        tail = substr(raw, element_at(max_ends, -1) + 1).cast("string")
        return concat(array_join(transform(spans, render_span), ""), tail)

    running_max_ends = prefix_scan(array_prepend(spans["end_byte"], 0), greatest)
    text_bytes = make_valid_utf8(text).cast("binary")
    masked = let(
        text_bytes,
        lambda raw: let(running_max_ends, lambda max_ends: rebuild_text(raw, max_ends)),
    )
    return when(size(spans) > 0, masked).otherwise(text)
