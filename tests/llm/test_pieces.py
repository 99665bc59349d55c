import hashlib
import os
import random

import pytest
import sentencepiece

from rollkeep.llm import queries
from rollkeep.llm.pieces import PieceTokenizer, merge_symbols
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def test_merge_symbols_prefers_best_rank_then_leftmost_pair():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("abc", {"ab": 1, "bc": 1}) == ["ab", "c"]
    assert merge_symbols("aaaaa", {"aa": 5, "aaaa": 1}) == ["aaaa", "a"]
    assert merge_symbols("abc", {"abc": 1}) == ["a", "b", "c"]
    assert merge_symbols("", {}) == []


def test_round_trip_matches_sentencepiece_on_edge_case_and_random_texts(
    spark, model_path, library
):
    rng = random.Random(1)
    fragments = [*"ab ▁\n\t.,é漢😀0", "  ", " " * 17, "the", "ing", "====", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(texts)])
    results = docs.select(
        "text", PieceTokenizer(spark, model_path).round_trip("text")
    ).collect()
    assert len(results) == len(texts) + len(EDGE_CASE_DOCUMENTS)
    for text, (ids, decoded) in results:
        assert ids == library.encode(text or "", add_eos=True)
        assert decoded == library.decode(ids) == (text or "").replace("▁", " ")


def test_bos_and_eos_tokens_are_optional(spark, model_path, library):
    texts_df = make_df(spark, "text string", [("so be it",), (None,)])
    for add_bos, add_eos in [(True, True), (False, False)]:
        ids = texts_df.select(
            PieceTokenizer(spark, model_path, add_bos, add_eos).encode("text")
        )
        assert_same_rows(
            ids,
            [
                (library.encode(text, add_bos=add_bos, add_eos=add_eos),)
                for text in ("so be it", "")
            ],
        )


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model_path, library):
    rng = random.Random(2)
    candidate_ids = [
        0,
        1,
        2,
        library.piece_to_id("▁"),
        *range(3, 300, 5),
        *range(228, 250),
    ]
    sequences = [
        [],
        [2],
        [1, 1, 272],
        [0, 272],
        *(rng.choices(candidate_ids, k=rng.randrange(9)) for _ in range(600)),
    ]
    ids_df = make_df(spark, "ids array<int>", [(None,), *((ids,) for ids in sequences)])
    for ids, text in ids_df.select(
        "ids", PieceTokenizer(spark, model_path).decode("ids")
    ).collect():
        assert text == (library.decode(ids) if ids else "")


def test_rejects_model_with_normalization(spark, library, tmp_path):
    # The appended protobuf fragment enables remove_extra_whitespaces.
    (tmp_path / "other.model").write_bytes(
        library.serialized_model_proto() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="leave texts as they are"):
        PieceTokenizer(spark, str(tmp_path / "other.model"))


def test_non_bpe_model_fails_consistency_check(spark, library, sample_docs, tmp_path):
    # The appended protobuf fragment sets the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        library.serialized_model_proto() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(Exception, match="gives another result"):
        sample_docs.select(
            PieceTokenizer(spark, str(tmp_path / "other.model")).encode("text")
        ).collect()


def test_report_hashes_match_sentencepiece(
    spark, sample_bucket, sample_docs, no_docs, library
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        build_expected_row(*row)
        for row in sample_docs.select("doc_id", "text").collect()
    ]
    assert_same_rows(queries.piece_round_trips(spark, sample_bucket), expected)
    assert queries.tokenize_documents(no_docs).collect() == []
