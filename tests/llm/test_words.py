"""Test that word and n-gram hashes match if and only if the words match."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leaktrace.llm.arrays import slice_batches
from leaktrace.llm.words import hash_ngrams, hash_words
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.sampled_from(["a", "b", "\0", "é", "abcdefgh", " ", " ", "\n", "\xa0"]),
    max_size=14,
).map("".join)


@settings(database=None, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6), st.integers(1, 4))
def test_ngrams_map_one_to_one_to_hashes(texts, ngram_size):
    hashes, offsets = hash_ngrams(
        *hash_words(pa.array(["sliced off", *texts])[1:]), ngram_size
    )
    ngrams = [
        [
            tuple(w[i : i + ngram_size])
            for i in range(max(len(w) - ngram_size + 1, bool(w)))
        ]
        for w in map(words_of, texts)
    ]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, ngrams))
    flat_ngrams = sum(ngrams, [])
    assert (
        len(set(zip(flat_ngrams, hashes.tolist(), strict=True)))
        == len(set(flat_ngrams))
        == len(set(hashes.tolist()))
    )


def test_slice_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["", "abc", "a" * 50, "de", "f"]})
    slices = slice_batches([batch, batch.slice(0, 0)], size=10)
    assert [batch_slice["text"].to_pylist() for batch_slice in slices] == [
        ["", "abc", "a" * 50],
        ["de", "f"],
    ]
