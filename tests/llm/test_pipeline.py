import os
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import lit

import corpus_pipeline
from rollkeep.llm import queries
from rollkeep.llm.kneser_ney import KneserNeyModel
from rollkeep.scratch import materialize
from tests.helpers import make_df, settings
from tests.llm.corpus import assert_columns_preserved, generate_text


def test_pipeline_filters_and_redacts_injected_documents(
    spark, sample_bucket, sample_docs, quality_labels, tmp_path
):
    english_rows = sample_docs.where("lang = 'en' AND n_chars > 3000").collect()
    high_quality_rows = [row for row in english_rows if quality_labels.get(row.doc_id)]
    unique_texts = [
        " ".join(reversed(row.text.split()[:200])) for row in high_quality_rows[:4]
    ]
    benchmark_text = queries.read(spark, sample_bucket, "benchmark").first().text
    # Synthetic cases: low-quality text, a duplicate, benchmark contamination, an email address, and clean text.
    injected = {
        -1: unique_texts[0].replace(" ", "$$$ "),
        10**6: high_quality_rows[0].text,
        -3: f"{unique_texts[1]} {benchmark_text}",
        -4: f"{unique_texts[2]} someone@mail.example",
        -5: unique_texts[3],
    }
    injected_df = make_df(
        spark, "doc_id long, text string", injected.items()
    ).withColumn("lang", lit("en"))
    sample_docs.unionByName(injected_df, allowMissingColumns=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for table in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / table).symlink_to(Path(sample_bucket) / table)

    token_ids = dict(
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids")
        .collect()
    )
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert set(injected) & set(token_ids) == {-4, -5}
    assert (
        tokenizer.decode(token_ids[-4]).endswith(" [EMAIL]")
        and tokenizer.decode(token_ids[-5]) == unique_texts[3]
    )
    assert 0.7 < len(token_ids) / sample_docs.count() < 0.9


def test_quality_stage_trains_on_each_trusted_text_once(spark, tmp_path, monkeypatch):
    # Synthetic corpus: many short trusted texts, one very long trusted text, and one unlabeled text.
    trusted = [f"{generate_text(i, 8)} own{i}" for i in range(1200)] + [
        generate_text(0, 30_000)
    ]
    docs = make_df(
        spark, "doc_id long, text string", enumerate([*trusted, "unlabelled"])
    ).withColumn("lang", lit("en"))
    labels = spark.range(len(trusted)).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    training_texts = []
    original_train = KneserNeyModel.train

    def record_training_texts(training_df, *args):
        training_texts.extend(row.text for row in training_df.collect())
        return original_train(training_df, *args)

    monkeypatch.setattr(KneserNeyModel, "train", record_training_texts)
    corpus_pipeline.keep_fluent(spark, docs, str(tmp_path))
    assert sorted(training_texts) == sorted(trusted)


@pytest.mark.parametrize("source, survivors", [("odd_docs", 11), ("no_docs", 0)])
def test_all_stages_handle_edge_case_and_empty_tables(
    spark, sample_bucket, request, source, survivors
):
    docs = input_docs = request.getfixturevalue(source)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for name, stage in corpus_pipeline.STAGES:
            assert_columns_preserved(docs, input_docs)
            docs = materialize(stage(spark, docs, sample_bucket), name)
    assert docs.count() == survivors
