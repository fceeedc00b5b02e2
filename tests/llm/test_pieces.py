"""Test encoding and decoding against the ``sentencepiece`` library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from leaktrace.llm.jobs import MODEL_FILE
from leaktrace.llm.lattice import find_piece_matches
from leaktrace.llm.pieces import decode_documents, encode_documents, load_vocabulary
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def hard_texts(library) -> list[str]:
    """Return texts with competing merges across piece boundaries and repeated patterns with tied merge scores."""
    rng = random.Random(1)
    pieces = [
        piece.replace("▁", " ")
        for piece in library.id_to_piece(list(range(library.vocab_size())))
    ]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([700, 5000, None])], k=8))
        for _ in range(5000)
    ]
    repetitive_texts = [
        pattern * count + "x"
        for pattern in (" ", "-", "a", "ab", "= ", "\n ")
        for count in range(70)
    ]
    return [*texts, *repetitive_texts, *pieces, "", "▁a▁", "\U0010ffff\U0010fffe \0"]


def test_suffix_array_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.concatenate(
        [rng.integers(0, 3, 400), np.ones(60, int), np.arange(3, 900)]
    )
    pieces = [
        [1],
        [2, 1],
        [1, 1, 2, 1, 2, 2],
        [1] * 17,
        list(range(100, 117)),
        [899],
        [899, 1],
        [1000],
    ]
    starts, rows = find_piece_matches(
        text, np.array([piece + [0] * (17 - len(piece)) for piece in pieces])
    )
    candidates = (
        (start, row, piece)
        for start in range(len(text))
        for row, piece in enumerate(pieces)
    )
    expected = [
        (start, row)
        for start, row, piece in candidates
        if text[start : start + len(piece)].tolist() == piece
    ]
    assert sorted(zip(starts.tolist(), rows.tolist(), strict=True)) == expected


def test_bpe_token_ids_match_sentencepiece(vocabulary, library, hard_texts):
    assert vocabulary.encode(hard_texts).to_pylist() == library.encode(hard_texts)


@settings(database=None, deadline=None, max_examples=50)
@given(
    st.lists(st.text(), max_size=4),
    st.lists(st.lists(st.integers(0, 400), max_size=8), min_size=1, max_size=4),
)
def test_encode_and_decode_match_sentencepiece_on_arbitrary_input(
    vocabulary, library, texts, id_lists
):
    assert vocabulary.encode(texts).to_pylist() == [
        library.encode(text) for text in texts
    ]
    assert vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32()))) == [
        library.decode(ids) for ids in id_lists
    ]


def test_unigram_model_without_byte_fallback_matches_sentencepiece(
    model_file, hard_texts, tmp_path
):
    # Reuse the pieces with synthetic scores that sum exactly in float32.
    model = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(2)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randint(256, 4096) / 256
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    expected = SentencePieceProcessor(model_file=str(path)).encode(hard_texts)
    assert load_vocabulary(path).encode(hard_texts).to_pylist() == expected


def test_edge_case_documents_round_trip(documents, vocabulary, library):
    rows = [(doc_id, text) for doc_id, text, _ in make_edge_case_rows()] + [(1, "a▁b")]
    encoded_df = encode_documents(documents(rows), vocabulary)
    expected = [
        (doc_id, ids := library.encode(text or ""), len(ids), doc_id != 1)
        for doc_id, text in rows
    ]
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(
        decode_documents(encoded_df, vocabulary),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )


def test_decode_handles_null_and_invalid_ids_and_empty_input(
    frame, documents, vocabulary
):
    encoded_df = frame(
        [(1, None), (2, []), (3, [None, -1, 10**9])],
        "doc_id long, token_ids array<int>",
    )
    assert_rows_equal(
        decode_documents(encoded_df, vocabulary), [(1, ""), (2, ""), (3, " ⁇ " * 3)]
    )
    assert (
        decode_documents(
            encode_documents(documents([]), vocabulary), vocabulary
        ).count()
        == 0
    )
