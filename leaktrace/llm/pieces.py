"""Encoding and decoding with a SentencePiece model.

The distinct words in a batch are concatenated, and a suffix array over that text finds all piece matches. The
matches form lattice edges, which are relaxed in position order: by score for a unigram model, and by merge order
for a BPE model. The resulting ids exactly match those of the ``sentencepiece`` library, which is used only to load
the model and normalise the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from leaktrace.llm.arrays import (
    from_list_array,
    from_string_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    to_list_array,
    to_binary_array,
)
from leaktrace.llm.documents import doc_id, sanitize_text
from leaktrace.llm.lattice import Lattice, find_piece_matches
from leaktrace.llm.merge_order import MergeOrder

SPACE_MARK = "▁"
# A unigram model scores an unknown character as its minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# Bytes of distinct words processed per lattice, regardless of document length.
_LATTICE_BYTES = 1 << 19
_ESCAPED_BYTE_REGEX = re.compile("[\udc80-\udcff]")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_REGEX.sub("�", data.decode(errors="surrogateescape"))


class Vocabulary:
    """A SentencePiece vocabulary prepared for use on executors. Create one with :func:`load_vocabulary`."""

    def __init__(
        self, model: SentencePieceProcessor, is_bpe: bool, adds_space: bool
    ) -> None:
        self._model, self._unknown = model, model.unk_id()
        all_ids = list(range(model.vocab_size()))
        pieces = model.id_to_piece(all_ids)
        self._byte_ids = np.array(
            [piece_id for piece_id in all_ids if model.is_byte(piece_id)], np.int32
        )
        special_ids = {
            self._unknown,
            *self._byte_ids.tolist(),
            *filter(model.is_control, all_ids),
        }
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special_ids
        }

        self._scores = np.array(model.get_score(all_ids))
        self._scores[self._unknown] = self._scores.min() - _UNKNOWN_PENALTY
        self._merges = MergeOrder(piece_to_id, self._scores) if is_bpe else None
        self._lengths = np.array(
            [len(piece) if piece in piece_to_id else 1 for piece in pieces], np.int32
        )
        self._spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in piece_to_id
        )

        self._searched = np.array(
            self._merges.reachable if is_bpe else list(piece_to_id.values()), np.int32
        )
        code_points = np.array([pieces[piece_id] for piece_id in self._searched]).view(
            np.uint32
        )
        self._alphabet = np.union1d(code_points, [0])
        self._spellings = (
            np.searchsorted(self._alphabet, code_points)
            .astype(np.int32)
            .reshape(len(self._searched), -1)
        )

        surfaces = [
            piece.replace(SPACE_MARK, " ").encode() if piece in piece_to_id else b""
            for piece in pieces
        ]
        surfaces[self._unknown] = model.decode([self._unknown]).encode()
        for byte_value, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte_value])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._has_added_space = np.array(
            [
                adds_space and piece in piece_to_id and piece[0] == SPACE_MARK
                for piece in pieces
            ]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        data, offsets = from_string_array(
            pa.array([self._model.normalize(text) for text in texts], pa.large_string())
        )
        word_offsets = self._word_offsets(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        unique_words = pa.record_batch(
            {"text": words.dictionary.cast(pa.large_string())}
        )
        chunks = [
            self._encode_words(batch["text"])
            for batch in slice_batches([unique_words], size=_LATTICE_BYTES)
        ]
        encoded = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        ids, id_offsets = from_list_array(encoded.take(words.indices))
        return to_list_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids. Control ids are skipped; null and invalid ids decode as the unknown token."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = from_string_array(self._surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts, ends = offsets[:-1].copy(), offsets[1:]
        non_empty = np.flatnonzero(starts < ends)
        starts[non_empty] += self._has_added_space[
            ids[np.searchsorted(piece_offsets, starts[non_empty], "right") - 1]
        ]
        return [
            _decode_utf8(data[start:end].tobytes())
            for start, end in np.c_[starts, ends].tolist()
        ]

    def _word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split the texts before each run of spaces, unless the model has multi-word pieces."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            first, second, third = SPACE_MARK.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_offsets] = True
            is_boundary[space_offsets + 3] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        # Terminate each word with a separator that no piece matches.
        separator_offsets = lengths_to_offsets(lengths + 1)[1:] - 1
        code_points = np.insert(
            _to_code_points(from_string_array(words)[0].tobytes().decode()),
            lengths_to_offsets(lengths)[1:],
            0,
        )
        ends, ids = self._path(code_points)

        counts = np.ones(len(ids), np.int64)
        separator_indices = np.searchsorted(ends, separator_offsets + 1)
        counts[separator_indices] = 0
        unknown = np.flatnonzero((ids == self._unknown) & (counts > 0))
        if len(self._byte_ids):
            unknown_chars = code_points[ends[unknown] - 1]
            counts[unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, "right"
            )
            utf8_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(ids, counts)
            ids[concat_ranges(lengths_to_offsets(counts)[unknown], counts[unknown])] = (
                self._byte_ids[utf8_bytes]
            )
        else:
            counts[unknown[1:][np.diff(unknown) == 1]] = 0
            ids = np.repeat(ids, counts)
        return to_list_array(
            ids, np.append(0, lengths_to_offsets(counts)[separator_indices])
        )

    def _path(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment a text and return its pieces' end offsets and ids. Unmatched characters get the unknown id."""
        symbol_lookup = np.zeros(
            max(code_points.max(initial=0), self._alphabet[-1]) + 1, np.int32
        )
        symbol_lookup[self._alphabet] = np.arange(len(self._alphabet))
        starts, piece_indices = find_piece_matches(
            symbol_lookup[code_points], self._spellings
        )
        ids = self._searched[piece_indices]
        unmatched = np.flatnonzero(
            np.bincount(starts[self._lengths[ids] == 1], minlength=len(code_points))
            == 0
        )
        starts = np.append(starts, unmatched)
        ids = np.append(ids, np.full(len(unmatched), self._unknown, np.int32))
        lattice = Lattice(len(code_points), starts, ids, self._lengths)
        if self._merges:
            return lattice.allowed_path(self._merges.stay_apart, self._unknown)
        return lattice.best_path(self._scores)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a local BPE or unigram ``.model`` file. Executors receive the vocabulary and do not need the file."""
    model_bytes = Path(path).read_bytes()
    model = ModelProto.FromString(model_bytes)
    model_type = model.trainer_spec.model_type
    piece_proto = ModelProto.SentencePiece
    if model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError(f"{path} is neither a BPE nor a unigram model")
    if any(
        piece.type in (piece_proto.USER_DEFINED, piece_proto.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported"
        )
    adds_space = (
        model.normalizer_spec.add_dummy_prefix
        or model.normalizer_spec.remove_extra_whitespaces
    )
    return Vocabulary(
        SentencePieceProcessor(model_proto=model_bytes),
        model_type == TrainerSpec.BPE,
        adds_space,
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text and return its ``token_ids``, ``n_tokens`` and a ``round_trips`` flag.

    A text does not round-trip if normalisation changes it or if it contains U+2581, which decodes as a space. Null
    and empty texts have no tokens. Rows are encoded without a shuffle, so null and duplicate ids pass through and
    empty input produces no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            ids = vocabulary.encode(texts)
            round_trips = [
                decoded == text
                for decoded, text in zip(vocabulary.decode(ids), texts, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": ids,
                    "round_trips": round_trips,
                }
            )

    schema = "doc_id long, token_ids array<int>, round_trips boolean"
    encoded = docs.select(doc_id(), sanitize_text()).mapInArrow(encode, schema)
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "round_trips",
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` to ``text``. Null lists become empty strings; see :meth:`Vocabulary.decode`."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": vocabulary.decode(batch["token_ids"]),
                }
            )

    id_lists = encoded.select(doc_id(), col("token_ids").cast("array<long>"))
    return id_lists.mapInArrow(decode, "doc_id long, text string")
