"""Language model scoring with byte-level prediction by partial matching (PPM).

The trie is a table with one row per context, trained on any amount of text. A byte is encoded in the
longest context in which it was observed. Each longer context first encodes an escape, whose count is
the number of distinct symbols in that context (Moffat's method C, 1990). The symbols of a context that
escaped are excluded from the shorter ones, and below the root all remaining bytes are equally likely.

An *event* is a byte and its full context, packed into a long with the latest byte least significant. Its
code length depends on nothing else, so each distinct event is looked up once, however often it occurs.

This applies to a pretrained model. ``adaptive_scores`` instead builds a new trie incrementally for each text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log10,
    map_from_entries,
    map_keys,
    max_by,
    octet_length,
    shiftright,
    size,
    struct,
    try_divide,
    try_element_at,
    try_mod,
    when,
)

from rollkeep.llm.batches import to_list_array, make_arrow_udf, string_buffers
from rollkeep.llm.count_tables import MAX_HOT_KEYS, count_keys, sum_weights
from rollkeep.llm.text import DOC_KEY_COLUMNS, identity, text_or_empty
from rollkeep.scratch import materialize, materialized

_ALPHABET_SIZE = 256
# UTF-8 never uses this byte. It pads the context at the start of a text and serves as the end marker.
_BOUNDARY = b"\xff"
_NODE_KEYS = ["depth", "context"]


def _extract_events(texts: pa.Array, order: int, normalize: bool) -> pa.ListArray:
    if normalize:
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        )
        texts = pc.binary_join(words, " ")
    data, offsets = string_buffers(
        pc.binary_join_element_wise(
            _BOUNDARY * order, texts.cast(pa.binary()), _BOUNDARY, b""
        )
    )
    events = np.zeros(len(data), np.int64)
    for lookahead in range(order + 1):
        events <<= 8
        events[: len(data) - lookahead] |= data[lookahead:]
    cross_boundary_indices = (offsets[1:, None] - np.arange(1, order + 1)).ravel()
    return to_list_array(
        np.delete(events, cross_boundary_indices), np.diff(offsets) - order
    )


def _last_bytes(packed: Column, count: Column) -> Column:
    """Return the lowest ``count`` bytes, or null for a negative count so that the root has no parent."""
    return try_mod(packed, F.pow(lit(_ALPHABET_SIZE), count).cast("long"))


def _expand_contexts(events: DataFrame, depths: range) -> DataFrame:
    """Explode each event into one row per depth, with its ``symbol`` and the ``context`` of that length."""
    return events.withColumn(
        "depth", explode(lit(list(depths)).cast("array<int>"))
    ).withColumns(
        {
            "context": _last_bytes(shiftright("key", 8), col("depth")),
            "symbol": col("key") % _ALPHABET_SIZE,
        }
    )


def _parent_keys() -> list[Column]:
    return [
        (col("depth") - 1).alias("depth"),
        _last_bytes(col("context"), col("depth") - 1).alias("context"),
    ]


def _build_trie_nodes(events: DataFrame, order: int) -> DataFrame:
    """Count symbols per context. Shorter contexts count a symbol once per child context (update exclusion)."""
    leaf_counts = _expand_contexts(events, range(order, order + 1)).select(
        *_NODE_KEYS, "symbol", col("frequency").alias("count")
    )
    context_symbols = (
        _expand_contexts(events, range(1, order + 1))
        .select(*_NODE_KEYS, "symbol")
        .distinct()
    )
    edges = leaf_counts.unionByName(
        context_symbols.groupBy(*_parent_keys(), "symbol").count()
    )
    escape_count = when(F.count("*") < _ALPHABET_SIZE, F.count("*")).otherwise(0)
    return edges.groupBy(*_NODE_KEYS).agg(
        map_from_entries(collect_list(struct("symbol", "count"))).alias("counts"),
        escape_count.alias("escapes"),
        (F.sum("count") + escape_count).alias("total"),
    )


def _with_escape_weights(nodes: DataFrame) -> DataFrame:
    """Add each context's log10 escape weight: its escape probability divided by the parent's mass after exclusion."""
    parents = nodes.select(
        struct(*_NODE_KEYS).alias("link"), struct("counts", "total").alias("parent")
    )
    excluded_count = aggregate(
        map_keys("counts"),
        lit(0.0),
        lambda acc, symbol: acc + col("parent.counts")[symbol],
    )
    remaining_mass = when(
        col("depth") == 0, 1 - size("counts") / _ALPHABET_SIZE
    ).otherwise((col("parent.total") - excluded_count) / col("parent.total"))
    escape_weight = log10(try_divide(col("escapes") / col("total"), remaining_mass))
    with_parents = nodes.withColumn("link", struct(*_parent_keys())).join(
        parents, "link", "left"
    )
    return with_parents.select(
        *_NODE_KEYS, "counts", "total", escape_weight.alias("escape")
    )


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model. ``trie`` can be saved as Parquet and passed back to the constructor."""

    trie: DataFrame
    order: int
    normalize: bool

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, normalize: bool = False
    ) -> PpmModel:
        """Train on every row, using contexts of up to ``order`` bytes. Empty input yields a uniform distribution.

        With ``normalize``, the model lowercases A-Z, trims whitespace and collapses it to single spaces.
        """
        if not 0 <= order <= 6:
            raise ValueError(
                "order must be from 0 to 6, so that an event fits into a long"
            )
        event_counts = count_keys(
            docs, partial(_extract_events, order=order, normalize=normalize), "long"
        )
        with materialized(event_counts, "events") as events, materialized(
            _build_trie_nodes(events, order), "contexts"
        ) as nodes:
            return cls(
                materialize(_with_escape_weights(nodes), "trie"), order, normalize
            )

    def _price(self, events: DataFrame) -> DataFrame:
        """Compute each event's log10 probability as ``score``."""
        # Broadcast the top two levels to avoid skew: nearly all events join to their 257 or fewer contexts.
        top_levels = broadcast(self.trie.where("depth < 2"))
        path_nodes = _expand_contexts(events, range(2)).join(
            top_levels, _NODE_KEYS, "left"
        )
        path_nodes = path_nodes.unionByName(
            _expand_contexts(events, range(2, self.order + 1)).join(
                self.trie, _NODE_KEYS
            )
        )
        count = try_element_at("counts", "symbol")
        escape_score = F.sum(when(count.isNull(), col("escape")))
        symbol_score = max_by(
            log10(count / col("total")), when(count.isNotNull(), col("depth"))
        )
        score = coalesce(escape_score, lit(0.0)) + coalesce(
            symbol_score, lit(-math.log10(_ALPHABET_SIZE))
        )
        return path_nodes.groupBy("key", "frequency").agg(score.alias("score"))

    def score(self, docs: DataFrame, hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
        """Compute the code length of each full text plus its end marker. Empty or null text has only the marker.

        Returns one row per distinct document: ``DOC_KEY_COLUMNS``, ``n_symbols`` (bytes plus the end marker),
        ``score`` (log10 probability) and ``bits_per_symbol``.
        """
        extract_events = partial(
            _extract_events, order=self.order, normalize=self.normalize
        )
        with materialized(count_keys(docs, extract_events, "long"), "events") as events:
            event_scores = materialize(self._price(events), "code-lengths")
        return sum_weights(
            docs.select("doc_id", "text"), extract_events, event_scores, hot_keys
        ).select(
            *DOC_KEY_COLUMNS,
            col("n_keys").alias("n_symbols"),
            "score",
            _bits_per_symbol(col("n_keys")),
        )


def _bits_per_symbol(n_symbols: Column) -> Column:
    return (-math.log2(10) * col("score") / n_symbols).alias("bits_per_symbol")


def _adaptive_score(text: bytes, order: int) -> float:
    """Return the log10 probability of a text and its end marker. Each byte updates only the contexts used to encode it."""
    data = _BOUNDARY * order + text + _BOUNDARY
    trie = {}
    score = 0.0
    for pos in range(order, len(data)):
        symbol, probability, excluded = data[pos], 1.0, ()
        for start in range(pos - order, pos + 1):
            counts = trie.setdefault(data[start:pos], {})
            symbol_count = counts.get(symbol, 0)
            if counts:
                total = (
                    len(counts) + sum(counts.values()) - sum(map(counts.get, excluded))
                )
                probability *= (symbol_count or len(counts)) / total
                # A context's symbols are a superset of those in longer contexts, so they form the full exclusion set.
                excluded = tuple(counts)
            counts[symbol] = symbol_count + 1
            if symbol_count:
                break
        else:
            probability /= _ALPHABET_SIZE - len(excluded)
        score += math.log10(probability)
    return score


def adaptive_scores(docs: DataFrame, order: int = 4) -> DataFrame:
    """Compute the code length of each full text using a trie that starts empty and adapts to that text alone.

    Requires no training or shuffle. Repetitive text gets a short code length. Bytes are encoded sequentially, so
    this is slower than ``PpmModel``, and each task holds the contexts of one text in memory. Returns the columns of
    ``PpmModel.score`` for every row, including duplicates. Empty or null text has only the end marker (8 bits).
    """
    if order < 0:
        raise ValueError("order must not be negative")

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _adaptive_score(text, order)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.float64(),
        )

    n_symbols = octet_length(text_or_empty()).cast("long") + 1
    score = make_arrow_udf(docs.sparkSession, score_batch, "double")(text_or_empty())
    scored = docs.select(
        *identity(), n_symbols.alias("n_symbols"), score.alias("score")
    )
    return scored.select("*", _bits_per_symbol(col("n_symbols")))
