"""Predefined corpus reports, each a function of ``(spark, corpus_path)``.

A corpus is a directory with the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``. Large values are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from rollkeep.llm.chat import ChatTemplate, format_conversations
from rollkeep.llm.decontamination import Decontaminator
from rollkeep.llm.fluency import PerplexityFilter
from rollkeep.llm.pieces import PieceTokenizer
from rollkeep.llm.pii import PiiModel
from rollkeep.llm.ppm import PpmModel
from rollkeep.llm.quality_rules import RuleFilter
from rollkeep.llm.sharding import assign_shards, jump_hash, stable_key
from rollkeep.llm.simhash import SimHash
from rollkeep.llm.text import DOC_KEY_COLUMNS, text_or_empty
from rollkeep.llm.unigram import unigram_scores
from rollkeep.llm.url_filter import UrlFilter
from rollkeep.session import summary_frame

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24
# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Equivalent DuckDB queries over views named after the tables. The tests compare them with the Spark results.
URL_VERDICTS_SQL = (
    resources.files(__package__) / "sql" / "url_verdicts.sql"
).read_text(encoding="utf-8")
BENCHMARK_OVERLAP_SQL = (
    resources.files(__package__) / "sql" / "benchmark_overlap.sql"
).read_text(encoding="utf-8")


def read(spark: SparkSession, corpus_path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_path.rstrip('/')}/{table}.parquet")


def trusted_ids(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return the ids of documents labelled high quality that have no low-quality or toxic label."""
    aggregations = F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    worst_labels = (
        read(spark, corpus_path, "labels").groupBy("doc_id").agg(*aggregations)
    )
    return worst_labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )


def _digest(parts: Column, separator: str) -> Column:
    return sha2(array_join(parts.cast("array<string>"), separator), 256)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's EOS-terminated ``token_ids``, the token count, and digests of the ids and the decoded text.

    The model is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    tokenized = docs.select(
        "doc_id",
        PieceTokenizer(docs.sparkSession, model_path).round_trip("text").alias("coded"),
    )
    return tokenized.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        _digest(col("coded.ids"), " ").alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        col("coded.ids").alias("token_ids"),
    )


def piece_round_trips(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary and decode it again."""
    return tokenize_documents(read(spark, corpus_path, "documents")).drop("token_ids")


def language_model_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Score every document with a PPM model and a unigram baseline, both trained with 20% of documents held out."""
    docs = read(spark, corpus_path, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    train_docs = docs.where(~is_held_out)
    baseline = unigram_scores(docs, train_docs).withColumn(
        "identity", struct(*DOC_KEY_COLUMNS)
    )
    scores = (
        PpmModel.train(train_docs, normalize=True)
        .score(docs)
        .withColumn("identity", struct(*DOC_KEY_COLUMNS))
    )
    return baseline.join(scores.drop(*DOC_KEY_COLUMNS), "identity").select(
        "doc_id",
        is_held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_symbol",
        ),
    )


def personal_data_spans(spark: SparkSession, corpus_path: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the validated spans."""
    docs = read(spark, corpus_path, "documents")

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    validated_spans = F.filter("spans", lambda span: span["proven"])

    def count_validated(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = PiiModel.fit(docs).find(docs)
    return detections.select(
        "doc_id",
        *map(count_validated, ("email", "ip", "card", "phone")),
        _digest(format_spans(validated_spans), ",").alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = SimHash().groups(read(spark, corpus_path, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _merge_conversation_parts(parts: DataFrame) -> DataFrame:
    """Merge each conversation's parts into one row. Nearly all conversations have one part and skip the shuffle."""

    def concat_in_order(name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", name)))[name], ""
        ).alias(name)

    multipart_groups = parts.where("n_parts > 1").groupBy("conv_id")
    merged = multipart_groups.agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *map(concat_in_order, ("spoken", "trained")),
        bool_and("valid").alias("valid"),
    )
    return merged.unionByName(parts.where("n_parts = 1").drop("part", "n_parts"))


def chat_round_trips(
    turns: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Format conversations, then hash the turns parsed back from the output and the text included in the loss.

    SHA-256 digests of parts can't be combined, so this report, unlike the formatter, holds each conversation in one row.
    """
    template = template or ChatTemplate()
    parsed = format_conversations(turns, template).withColumn(
        "turns", template.parse(col("text"))
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        F.filter("segments", lambda seg: seg["loss"]),
        lambda seg: template.unescape(seg["text"]),
    )
    parts = parsed.select(
        *("conv_id", "part", "n_parts", "valid"),
        size("turns").cast("long").alias("n_turns"),
        array_join(turn_texts, "").alias("spoken"),
        array_join(loss_texts, "").alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    return _merge_conversation_parts(parts).select(
        "conv_id",
        "n_turns",
        sha2("spoken", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )


def perplexity_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Keep or reject each document by its perplexity under a model trained on documents labelled high quality."""
    docs = read(spark, corpus_path, "documents")
    return (
        PerplexityFilter()
        .classify(docs, trusted_ids(spark, corpus_path))
        .drop("text_hash")
    )


def shard_assignments(
    spark: SparkSession, corpus_path: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document to a shard by id, and also report its assignment with ``shards + 1`` shards.

    ``size`` is the record size in bytes: the text plus 8 bytes for the id.
    """
    records = read(spark, corpus_path, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, shards).withColumn(
        "grown_shard", jump_hash(stable_key(col("doc_id")), shards + 1)
    )


def url_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    records = [dict(zip(("host", "path", "verdict"), rule)) for rule in URL_RULES]
    rules = summary_frame(spark, records, "host string, path string, verdict string")
    return (
        UrlFilter(rules)
        .judge(read(spark, corpus_path, "pages").select("page_id", "url"))
        .drop("url")
    )


def benchmark_overlap(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and hash the ids of the matched items."""
    report = Decontaminator(read(spark, corpus_path, "benchmark")).report(
        read(spark, corpus_path, "documents")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def rule_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Compute each document's text metrics, and keep or reject it by the weighted votes of the quality rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    classified = RuleFilter().classify(read(spark, corpus_path, "documents"))
    return classified.select(
        "doc_id", *metric_columns, "base_failed", "kept", "probability"
    )
