"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction
from itertools import combinations

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "row document key shard slot text_hash size copies score label lines tokens copy position".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case ``(doc_id, text, source)`` rows.

    They cover nulls in every column, blank and very long texts, a duplicate row and a duplicate id.
    """
    return [
        (901, None, "a"),
        (902, "", None),
        (903, " \t\r\n\x0b\x0c", "b"),
        (904, prose(904, 60_000), "a"),
        (905, "x" * 20_000, None),
        (906, prose(906, 40), "b"),
        (906, prose(906, 40), "b"),
        (907, prose(907, 30), "b"),
        (907, prose(908, 30), "c"),
        (None, prose(909, 25), "c"),
        (-910, "\0 😀 ﻿中文", "c"),
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def jaccard_groups(rows: list[tuple], width: int, threshold: Fraction) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` rows computed from all-pairs Jaccard similarity."""
    docs = [words_of((row[1] or "").translate(_LOWER_CASE)) for row in rows]
    shingles = [
        {tuple(doc[i : i + width]) for i in range(max(len(doc) - width + 1, bool(doc)))}
        for doc in docs
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    labels = [
        min((rows[member][0] for member in component), key=by_id)
        for component in components
    ]
    return [
        (row[0], len(s), label, deg)
        for row, s, label, deg in zip(rows, shingles, labels, degrees, strict=True)
    ]
