"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollkeep.llm.text import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    identity,
    join_report,
    let,
    prefix_scan,
    unique_column_name,
    text_or_empty,
    window_starts,
    exclude_documents,
)
from rollkeep.scratch import materialize

# All non-alphanumeric ASCII. Java matches an enumerated character class much faster than one with ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def _normalized_words() -> Column:
    return array_remove(split(ascii_lower(text_or_empty()), f"[{_SEPARATORS}]+"), "")


def _windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode ``words`` into one row per sliding window of each length, with its 1-based ``start`` and ``digest``."""
    hashed = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    with_length = hashed.withColumn("length", explode(lit(lengths)))
    with_start = with_length.withColumn(
        "start", explode(window_starts(col("words"), col("length")))
    )
    return with_start.withColumn(
        "digest", xxhash64(F.slice("hashes", "start", "length"))
    )


def _window_text() -> Column:
    return array_join(F.slice("words", "start", "length"), " ").alias("window")


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted."""

    def merge(max_ends: Column) -> Column:
        indices = transform(spans, lambda _, i: i)
        first_indices = F.filter(
            indices,
            lambda i: coalesce(spans[i]["start"] > get(max_ends, i - 1), lit(True)),
        )
        last_indices = F.filter(
            indices,
            lambda i: coalesce(get(spans, i + 1)["start"] > max_ends[i], lit(True)),
        )
        return zip_with(
            first_indices,
            last_indices,
            lambda i, j: struct(
                spans[i]["start"].alias("start"), max_ends[j].alias("end")
            ),
        )

    return let(prefix_scan(spans["end"], greatest), merge)


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by the merged spans, along with their trailing separators."""

    def drop_covered_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    words = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    return concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        array_join(let(words, drop_covered_words), ""),
    )


class Decontaminator:
    """Detects n-gram overlap between documents and benchmark items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words. A shorter item is one window, and an item without words has none. A document
    is contaminated if it has at least one match and matches cover at least ``min_percent`` of its words.

    The benchmark's window hashes are broadcast as a prefilter, so only candidate positions are shuffled for
    exact comparison. With more than ``max_broadcast_windows`` windows, all positions are shuffled instead.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = 13,
        min_percent: int = 5,
        max_broadcast_windows: int = 5_000_000,
    ):
        items = benchmark.select("item_id", _normalized_words().alias("words")).where(
            size("words") > 0
        )
        n_words = least(size("words"), "length").alias("window_words")
        windows = (
            _windows(items, [window_words])
            .select("item_id", "digest", _window_text(), n_words)
            .distinct()
        )
        self._windows = materialize(windows, "benchmark-windows")
        self._min_percent = min_percent
        counts_by_length = dict(self._windows.groupBy("window_words").count().collect())
        self._lengths = sorted(counts_by_length) or [window_words]
        self._broadcast = sum(counts_by_length.values()) <= max_broadcast_windows

    def _candidates(self, docs: DataFrame) -> DataFrame:
        """Return candidate windows, plus each document's first window so that clean documents are reported too."""
        windows = _windows(
            docs.select(*identity(), _normalized_words().alias("words")), self._lengths
        )
        if self._broadcast:
            digests = broadcast(
                self._windows.select("digest", lit(True).alias("listed")).distinct()
            )
            windows = windows.join(digests, "digest", "left").where(
                "listed OR start = 1"
            )
        return windows.select(
            *DOC_KEY_COLUMNS,
            size("words").cast("long").alias("n_words"),
            "start",
            _window_text(),
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct document; an empty or null text has no words and is not contaminated.

        Columns: ``DOC_KEY_COLUMNS``, ``n_words``, ``item_ids`` (sorted, non-null IDs of matched items), ``spans``
        (matched word ranges, 0-based, ``end`` exclusive), ``n_hit`` (matched word count) and ``contaminated``.
        """
        start = col("start") - 1
        span = struct(start.alias("start"), (start + col("window_words")).alias("end"))
        verified = self._candidates(docs).join(
            self._windows.drop("digest"), "window", "left"
        )
        matches = verified.groupBy(*DOC_KEY_COLUMNS, "n_words").agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            let(
                sort_array(collect_set(when(col("window_words") > 0, span))),
                _merge_spans,
            ).alias("spans"),
        )
        n_hit = aggregate(
            "spans", lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
        )
        is_contaminated = (col("n_hit") > 0) & (
            100 * col("n_hit") >= self._min_percent * col("n_words")
        )
        return matches.withColumn("n_hit", n_hit).withColumn(
            "contaminated", is_contaminated
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows unchanged, preserving duplicates."""
        return exclude_documents(docs, self.report(docs).where("contaminated"))

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove all matched words from each row's text. The remaining text is unchanged, and nulls are preserved."""
        spans_col = unique_column_name(docs, "spans")
        hits = (
            self.report(docs)
            .where("n_hit > 0")
            .select(*DOC_KEY_COLUMNS, col("spans").alias(spans_col))
        )
        cleaned = when(col(spans_col).isNull(), col("text")).otherwise(
            _remove_word_spans(col("text"), col(spans_col))
        )
        return (
            join_report(docs, hits, "left").withColumn("text", cleaned).drop(spans_col)
        )
