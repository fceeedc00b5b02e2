"""Test that chunk-based deduplication finds the exact duplicate groups, even with hash collisions."""

from __future__ import annotations

import hashlib

import pytest

from leaktrace.llm.exact_dedup import Chunker, find_exact_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpus import by_id, make_edge_case_rows, prose, words_of

COLLISION_PRONE_CHUNKER = Chunker(least=8, spacing=16, most=64, bits=1)


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    normalized_texts = ["".join(words_of(row[1])) for row in rows]
    results = []
    for row, text in zip(rows, normalized_texts, strict=True):
        group = [
            other
            for other, other_text in zip(rows, normalized_texts, strict=True)
            if other_text == text
        ]
        keep_id = min(group, key=lambda other: (-len(other[1] or ""), by_id(other[0])))[
            0
        ]
        results.append(
            (
                row[0],
                keep_id,
                len(group),
                row[0] == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    return results


@pytest.mark.parametrize(
    "chunker", [Chunker(), COLLISION_PRONE_CHUNKER], ids=["usual", "colliding"]
)
def test_duplicate_groups_match_brute_force(documents, chunker):
    long_text = prose(904, 60_000)
    rows = [
        (1, "a b"),
        (2, "ab  "),
        (3, "a\n\tb"),
        (4, "a\xa0b"),
        (5, "A b"),
        (6, "ba"),
        (None, "ab \x0b"),
    ]
    rows += [(8, long_text + " "), (9, long_text[:-1] + "!"), (10, "x" * 20_064)]
    rows += [(20 + n, f"short {n}") for n in range(20)] + make_edge_case_rows()
    assert_rows_equal(
        find_exact_duplicates(documents(rows), chunker), brute_force_duplicates(rows)
    )


def test_insertion_changes_only_adjacent_chunks():
    chunker = Chunker()
    data = prose(1, 20_000).encode() + bytes(30_000)
    chunks = chunker.cut(data)
    shifted_chunks = chunker.cut(b"new" + data)
    assert b"".join(chunks) == data and max(map(len, chunks)) <= chunker.most
    assert len(chunks) > 50 and len(set(shifted_chunks) - set(chunks)) <= 2


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).count() == 0
