"""Encode and decode text with a SentencePiece BPE model that uses byte fallback.

Encoding starts from single characters and keeps a priority queue of adjacent pairs that form a piece. The
highest-scoring pair merges first, with ties broken left to right. No merge can span two bytes that are never
adjacent in any piece, so texts are split into segments there, and each task caches the encoded segments.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession

from rollkeep.llm.batches import (
    to_list_array,
    make_arrow_udf,
    string_buffers,
    list_lengths,
    lengths_to_offsets,
)

_SPACE = "▁"
_REMEMBERED_STRETCHES = 500_000
_REMEMBERED_BYTES = 64
# Appending this protobuf fragment to a serialized model disables normalizer_spec.add_dummy_prefix.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


def merge_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges until no adjacent pair forms a piece. ``costs`` maps each piece to its negated score."""
    size, get_cost = len(text), costs.get
    heap = [
        (cost, i, i + 2)
        for i in range(size - 1)
        if (cost := get_cost(text[i : i + 2])) is not None
    ]
    heapify(heap)
    # ends[i] is the end of the symbol starting at i (0 if none); starts[i] is the start of the symbol ending at i.
    ends = [*range(1, size + 1), 0]
    starts = list(range(-1, size))
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (cost := get_cost(text[starts[start] : end])) is not None:
                heappush(heap, (cost, starts[start], end))
            if end < size and (cost := get_cost(text[start : ends[end]])) is not None:
                heappush(heap, (cost, start, ends[end]))
    return [text[start:end] for start, end in enumerate(ends) if end]


class _Vocabulary:
    """Per-task lookup tables for a model. The sentencepiece library supplies the pieces and validates the output."""

    def __init__(self, model: bytes):
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self.mid_text_library = sentencepiece.SentencePieceProcessor(
            model_proto=model + _NO_LEADING_SPACE
        )
        self.ids = {}
        self.costs = {}
        self.remembered = {}
        surfaces = []
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.opens_word = np.zeros(processor.vocab_size(), bool)
        self.cuttable = np.ones((256, 256), bool)
        self.cuttable[:, 0x80:0xC0] = False
        for piece_id, piece in enumerate(
            map(processor.id_to_piece, range(processor.vocab_size()))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE, " ").encode())
                self.ids[piece], self.costs[piece] = piece_id, -processor.get_score(
                    piece_id
                )
                self.opens_word[piece_id] = piece.startswith(_SPACE)
        # 0xFF never occurs in text, so the extra byte pairs it creates as a separator are harmless.
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, self.ids)), np.uint8)
        self.cuttable[piece_bytes[:-1], piece_bytes[1:]] = False
        self.surfaces = pa.array(surfaces, pa.binary())
        self.visible = np.array([bool(surface) for surface in surfaces])

    def _encode_stretch(self, segment: str) -> list[int]:
        ids = []
        for symbol in merge_symbols(segment, self.costs):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self.byte_ids[byte] for byte in symbol.encode())
        return ids

    def _encode_stretches(self, segments: list[bytes]) -> pa.Array:
        """Encode distinct segments as packed token ids, validating each cache miss against sentencepiece."""
        if len(self.remembered) > _REMEMBERED_STRETCHES:
            self.remembered.clear()
        packed = list(map(self.remembered.get, segments))
        cache_misses = {
            i: _decode_utf8_lossy(segments[i])
            for i, ids in enumerate(packed)
            if ids is None
        }
        expected = (
            self.mid_text_library.encode(list(cache_misses.values()), num_threads=1)
            if cache_misses
            else []
        )
        for (i, segment), expected_ids in zip(
            cache_misses.items(), expected, strict=True
        ):
            ids = self._encode_stretch(segment)
            _require_sentencepiece_match(ids == expected_ids)
            packed[i] = array("i", ids).tobytes()
            if len(segments[i]) <= _REMEMBERED_BYTES:
                self.remembered[segments[i]] = packed[i]
        return pa.array(packed, pa.binary())

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.ListArray:
        raw = texts.cast(pa.binary()).fill_null(b"")
        prefixed = pc.if_else(
            pc.equal(raw, b""), raw, pc.binary_join_element_wise(b" ", raw, b"")
        )
        data, text_offsets = string_buffers(pc.replace_substring(prefixed, " ", _SPACE))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuttable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        distinct = segments.dictionary_encode()
        packed, offsets = string_buffers(
            self._encode_stretches(distinct.dictionary.to_pylist()).take(
                distinct.indices
            )
        )
        ids = packed.view(np.int32)
        lengths = np.diff(offsets[np.searchsorted(boundaries, text_offsets)]) // 4
        if len(raw):
            _require_sentencepiece_match(
                ids[: lengths[0]].tolist()
                == self.library.encode(_decode_utf8_lossy(raw[0].as_py()))
            )
        if add_bos:
            ids = np.insert(
                ids, lengths_to_offsets(lengths)[:-1], self.library.bos_id()
            )
            lengths = lengths + 1
        if add_eos:
            ids = np.insert(ids, lengths_to_offsets(lengths)[1:], self.library.eos_id())
            lengths = lengths + 1
        return to_list_array(ids, lengths)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(list_lengths(id_lists))
        has_surface = self.visible[ids]
        # A character never spans a control token, so decode the runs between control tokens separately.
        run_offsets = np.union1d(offsets, np.flatnonzero(~has_surface))
        run_bytes = pc.binary_join(
            to_list_array(self.surfaces.take(ids), np.diff(run_offsets)), b""
        ).to_pylist()
        texts = [
            "".join(map(_decode_utf8_lossy, run_bytes[start:end]))
            for start, end in pairwise(run_offsets.searchsorted(offsets))
        ]
        # Strip the leading space (dummy prefix) added during encoding.
        is_word_start = self.opens_word[ids[has_surface]]
        first_indices = lengths_to_offsets(has_surface)[offsets]
        texts = [
            text[1:] if text and is_word_start[first] else text
            for text, first in zip(texts, first_indices)
        ]
        if texts and texts[0]:
            _require_sentencepiece_match(
                texts[0] == self.library.decode(id_lists[0].as_py())
            )
        return pa.array(texts, pa.string())


def _decode_utf8_lossy(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


def _require_sentencepiece_match(matches: bool) -> None:
    if not matches:
        raise ValueError(
            "the sentencepiece library gives another result; the model must be of the plain merge type"
        )


class _LazyModel:
    """A serialized model whose lookup tables are built on first use in each task."""

    def __init__(self, model: bytes):
        self.model = model

    @cached_property
    def vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self.model)


class PieceTokenizer:
    """Column functions for a local SentencePiece model. It is shipped with the tasks, so executors don't need the file.

    The model must use byte fallback and must not normalise text. Every distinct segment, and the first full
    text of each Arrow batch, is validated against the sentencepiece library; a mismatch fails the job.
    Rows are processed independently, so duplicates get identical results. Nulls are treated as empty texts or lists.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        add_bos: bool = False,
        add_eos: bool = True,
    ):
        self._spark = spark
        self._marks = (add_bos, add_eos)
        self._shipped = _LazyModel(Path(model_path).read_bytes())
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=self._shipped.model
        )
        probe = " Aﬁ  ｂ\n "
        if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE):
            raise ValueError(
                "the model must add one leading space and otherwise leave texts as they are"
            )
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError("the model must have byte fallback")

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Empty text yields only the BOS and EOS ids, where enabled."""
        model, bos_eos_flags = self._shipped, self._marks
        return make_arrow_udf(
            self._spark,
            lambda texts: model.vocabulary.encode(texts, *bos_eos_flags),
            "array<int>",
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode any in-vocabulary ids to text. Control tokens are dropped and invalid UTF-8 bytes become U+FFFD."""
        model = self._shipped
        return make_arrow_udf(
            self._spark, lambda id_lists: model.vocabulary.decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of ``ids`` and ``decoded``."""
        model, bos_eos_flags = self._shipped, self._marks

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.vocabulary.encode(texts, *bos_eos_flags)
            return pa.StructArray.from_arrays(
                [ids, model.vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return make_arrow_udf(
            self._spark, encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(text)
