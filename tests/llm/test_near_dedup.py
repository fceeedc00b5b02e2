"""Test that the token-group similarity join finds the same edges as an all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from leaktrace.llm.near_dedup import drop_near_duplicates, find_jaccard_components
from leaktrace.llm.token_groups import BlockSize
from tests.compare import assert_rows_equal
from tests.llm.corpus import jaccard_groups, make_edge_case_rows, prose


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near-duplicate chains and clusters around the threshold, case variants and texts sharing boilerplate."""
    rng = random.Random(1)
    texts = [prose(seed, rng.randint(1, 70)) for seed in range(30)] + [
        prose(99, 60)
    ] * 30
    while len(texts) < 330:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = [
                f"edit{rng.randrange(4)}"
            ] * rng.randint(0, 1)
        texts.append(" ".join(words))
    texts += [f"{prose(500, 30)} {prose(seed, seed % 9)}" for seed in range(600, 640)]
    # Template variants that match directly, connect only through the bare template, or do not match.
    texts += [
        f"{prose(word_count, word_count)} {prose(-word_count * n, 4)}"
        for word_count in (80, 30, 31)
        for n in (2, 3, 3, 4)
    ]
    texts += [prose(30, 30)]
    texts += [prose(700 + seed, 25, vocabulary=2) for seed in range(30)] + [
        "Two words",
        "two\nWORDS ",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(900), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "level", "count_links"),
    [(4, Fraction(85, 100), True), (5, Fraction(4, 5), False)],
)
def test_components_match_brute_force_with_multi_block_groups(
    documents, width, level, count_links
):
    rows = (
        make_near_duplicate_corpus()
        + make_edge_case_rows()
        + [(950, prose(904, 59_000))]
    )
    components_df = find_jaccard_components(
        documents(rows), width, level, count_links, BlockSize(sets=3)
    )
    assert_rows_equal(
        components_df,
        [row[: 3 + count_links] for row in jaccard_groups(rows, width, level)],
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(documents):
    words = prose(1, 15).split()
    # These have 8, 10 and 11 five-word shingles, so the first two have a Jaccard similarity of exactly 0.8.
    chain = [(3, " ".join(words[:12])), (2, " ".join(words[:14])), (4, " ".join(words))]
    unmatched_rows = [(5, " ".join(words[:10]))]
    docs_df = documents(
        [*chain, (None, chain[0][1]), *unmatched_rows, *make_edge_case_rows()]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [chain[1], *unmatched_rows, *{row[:2] for row in make_edge_case_rows()}],
    )


def test_empty_input_and_invalid_threshold(documents):
    assert find_jaccard_components(documents([])).count() == 0
    with pytest.raises(ValueError, match="similarity"):
        find_jaccard_components(documents([]), similarity=0)
