"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact PII and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

Each stage takes ``(spark, docs, corpus_path)`` and processes the full output of the previous stage.
The corpus directory provides the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns, regardless of their names. All columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollkeep import build_session
from rollkeep.llm.decontamination import Decontaminator
from rollkeep.llm.fluency import PerplexityFilter
from rollkeep.llm.pii import PiiModel
from rollkeep.llm.queries import read, tokenize_documents, trusted_ids
from rollkeep.llm.simhash import SimHash
from rollkeep.scratch import materialize, materialized


def keep_fluent(spark: SparkSession, docs: DataFrame, corpus_path: str) -> DataFrame:
    """Drop documents with no words or with much higher perplexity than those labelled good. Duplicates are kept.

    The models and thresholds are fitted on all documents labelled good, regardless of count or length.
    """
    return PerplexityFilter().keep(docs, trusted_ids(spark, corpus_path))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_path: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest id."""
    return SimHash().deduplicate(docs)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, corpus_path: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content matches benchmark items. The rest are unchanged."""
    return Decontaminator(read(spark, corpus_path, "benchmark")).drop_documents(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, corpus_path: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = PiiModel.fit(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, corpus_path: str) -> DataFrame:
    """Compute ``token_ids`` and their digests for each row. Empty or null text yields only the EOS id."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_fluent),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Run the stages on the corpus's ``documents`` table, materializing each result to shared storage.

    Each intermediate table is deleted as soon as the next stage completes. The final table is kept and returned.
    """
    docs = read(spark, corpus_path, "documents")
    with ExitStack() as stack:
        for name, stage in STAGES[:-1]:
            with stack.pop_all():
                docs = stack.enter_context(
                    materialized(stage(spark, docs, corpus_path), name)
                )
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, corpus_path), name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
