"""Test the tiled int8 nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leaktrace.llm.neighbours import QuantizedBlock, distance_bounds, nearest_neighbours
from tests.compare import assert_rows_equal

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def test_distance_bounds_are_valid_and_tight():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 48)) * 10.0 ** rng.integers(-3, 4, (300, 1))
    block = QuantizedBlock.quantise(np.arange(300), vectors)
    lower, upper = distance_bounds(block, block)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        block.codes.dtype == np.int8
        and (lower <= distances).all()
        and (distances <= upper).all()
    )
    assert np.median((upper - lower) / upper) < 0.03


@pytest.mark.parametrize(
    "sizes",
    [(8, 20, 64), (3, 5, 2)],
    ids=["one panel", "many panels and blocks below k"],
)
def test_search_matches_brute_force_with_ties_and_invalid_rows(frame, sizes):
    vectors = np.random.default_rng(2).normal(size=(300, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::30] = vectors[50] + 1e-4 * vectors[1::30]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *([value, *vectors[0, 1:].tolist()] for value in (None, math.nan, math.inf)),
    ]
    rows = [
        *enumerate(vectors.tolist()),
        (50, vectors[50].tolist()),
        (None, vectors[0].tolist()),
    ]
    rows += [(1000 + 25 * n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (2000, [3.0, 0.0]),
        (2001, [0.0, 4.0]),
    ]
    embeddings_df = frame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "'x' AS id", "'x' AS block", "'x' AS score"
    )

    expected = [(2000, 1, 2001, 5.0)]
    for query_id in range(0, 300, 25):
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id], axis=1
        ).tolist()
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:7]
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    assert_rows_equal(
        nearest_neighbours(
            embeddings_df.filter("vec_id % 25 = 0"), embeddings_df, 7, *sizes
        ),
        expected,
    )


def test_no_queries_or_no_candidates(frame):
    single_row_df = frame([(1, [1.0])], EMBEDDING_SCHEMA)
    empty_df = frame([], EMBEDDING_SCHEMA)
    assert [
        nearest_neighbours(*dfs).count()
        for dfs in ((single_row_df, single_row_df), (empty_df, empty_df))
    ] == [0, 0]
