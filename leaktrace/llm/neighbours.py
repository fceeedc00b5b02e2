"""Exact k-nearest-neighbour search using a block matrix join over int8-quantized vectors.

Queries and corpus are split into blocks, and each pair of blocks forms a tile. Multiplying a tile's int8 codes
approximates every distance to within the two vectors' quantization errors. Only pairs that could be in the top k
given those bounds are rescored on the original vectors, so the result matches a brute-force search.

Each task holds a group of query blocks (a *panel*) with their heaps and streams through a group of corpus blocks
(a *lane*). The corpus is therefore shuffled once per panel rather than once per query block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from leaktrace.llm.arrays import run_offsets, to_list_array
from leaktrace.llm.documents import get_shuffle_partitions

_MAX_INT8_CODE = 127
# Allows for floating-point error in distances computed from norms and a dot product. Relative to the vector's norm.
_FLOAT_TOLERANCE = 1e-6
_RESULT_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SEARCH_KEYS = ["width", "panel", "lane"]


class QuantizedBlock(NamedTuple):
    """Vectors and their int8 quantization: ``vectors[i]`` is within ``errors[i]`` of ``codes[i] * scales[i]``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantizedBlock:
        exact = vectors.astype(np.float64)
        scales = np.abs(exact).max(axis=1) / _MAX_INT8_CODE
        codes = np.rint(exact / scales[:, None])
        errors = np.linalg.norm(exact - codes * scales[:, None], axis=1)
        errors += _FLOAT_TOLERANCE * np.linalg.norm(exact, axis=1)
        return cls(ids, vectors, codes.astype(np.int8), scales, errors)

    @classmethod
    def from_arrow(cls, packed: pa.StructScalar) -> QuantizedBlock:
        ids, vectors, codes, scales, errors = (
            packed[name].values.to_numpy() for name in cls._fields
        )
        return cls(
            ids,
            vectors.reshape(len(ids), -1),
            codes.reshape(len(ids), -1),
            scales,
            errors,
        )

    def squared_lengths(self) -> np.ndarray:
        return np.square(self.codes, dtype=np.int64).sum(axis=1) * self.scales**2


def distance_bounds(
    queries: QuantizedBlock, corpus: QuantizedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper distance bounds for each pair in a tile, using only the quantized vectors."""
    # NumPy matrix multiplication is only fast for floats. The chosen dtype represents these integers exactly.
    dtype = (
        np.float32 if queries.codes.shape[1] * _MAX_INT8_CODE**2 < 2**24 else np.float64
    )
    products = (queries.codes.astype(dtype) @ corpus.codes.astype(dtype).T) * np.outer(
        queries.scales, corpus.scales
    )
    approx = np.sqrt(
        np.maximum(
            np.add.outer(queries.squared_lengths(), corpus.squared_lengths())
            - 2 * products,
            0,
        )
    )
    error = np.add.outer(queries.errors, corpus.errors)
    return approx - error, approx + error


class _TopKHeaps:
    """Top-k heaps for a query block. Entries are ``(-distance, -id)``, so the worst candidate is at the root."""

    def __init__(self, queries: QuantizedBlock, k: int) -> None:
        self._queries, self._k = queries, k
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        # Per-query pruning thresholds: more distant candidates cannot be in the top k.
        self._limits = np.full(len(queries.ids), np.inf)

    def merge(self, corpus: QuantizedBlock) -> None:
        """Prune a tile by its distance bounds and push the remaining candidates with their exact distances."""
        lower, upper = distance_bounds(self._queries, corpus)
        is_self_match = self._queries.ids[:, None] == corpus.ids
        if len(corpus.ids) >= self._k and np.isinf(self._limits).any():
            upper[is_self_match] = np.inf
            self._limits = np.fmin(
                self._limits, np.partition(upper, self._k - 1, axis=1)[:, self._k - 1]
            )
        is_candidate = ~((lower > self._limits[:, None]) | is_self_match)
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            self._push(
                row, corpus.ids[is_candidate[row]], corpus.vectors[is_candidate[row]]
            )

    def found(self) -> pa.RecordBatch:
        heaps = zip(self._queries.ids.tolist(), self._heaps, strict=True)
        rows = [
            (query_id, -vec_id, -score)
            for query_id, heap in heaps
            for score, vec_id in heap
        ]
        return pa.RecordBatch.from_struct_array(pa.array(rows, _RESULT_TYPE))

    def _push(self, row: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        heap = self._heaps[row]
        distances = np.sqrt(
            np.square(vectors.astype(np.float64) - self._queries.vectors[row]).sum(
                axis=1
            )
        )
        for index in np.lexsort((ids, distances))[: self._k]:
            push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
            push(heap, (-float(distances[index]), -int(ids[index])))
        if len(heap) == self._k:
            self._limits[row] = -heap[0][0]


def _search_top_k(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k per (width, panel, lane) group. Groups must be contiguous, with query blocks first."""
    blocks = (block for batch in batches for block in batch.to_struct_array())
    for _, group in groupby(
        blocks, lambda block: [block[name].as_py() for name in _SEARCH_KEYS]
    ):
        panel: list[_TopKHeaps] = []
        for row in group:
            block = QuantizedBlock.from_arrow(row["packed"])
            if row["asks"].as_py():
                panel.append(_TopKHeaps(block, k))
            else:
                for heaps in panel:
                    heaps.merge(block)
        yield from (heaps.found() for heaps in panel)


def _pack_block(rows: pa.Table) -> pa.Table:
    ids = rows["id"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort((*vectors.T[::-1], ids))
    )
    order = order[run_offsets(ids[order])[:-1]]
    block = QuantizedBlock.quantise(ids[order], vectors[order])
    packed = pa.StructArray.from_arrays(
        [to_list_array(field.ravel(), [0, field.size]) for field in block],
        QuantizedBlock._fields,
    )
    return rows.select(["width", "block"]).slice(0, 1).append_column("packed", packed)


def _build_blocks(rows: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return the valid vectors packed into one row per (width, block), along with the number of blocks."""
    element_type = (
        "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
    )
    num_blocks = max(1, math.ceil(rows.count() / block_size))
    vectors = rows.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    bucketed = vectors.filter(is_valid & col("id").isNotNull()).withColumns(
        {
            "width": size("vector"),
            "block": pmod(xxhash64("id"), lit(num_blocks)).cast("int"),
        }
    )
    fields = f"ids array<long>, vectors array<{element_type}>, codes array<byte>, scales array<double>, errors array<double>"
    return (
        bucketed.groupBy("width", "block").applyInArrow(
            _pack_block, f"width int, block int, packed struct<{fields}>"
        ),
        num_blocks,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    query_block: int = 512,
    corpus_block: int = 2048,
    panel_blocks: int = 64,
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows by Euclidean distance, as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by the smaller id, and
    corpus rows with the query's id are excluded. Rows are dropped if the id is null or the vector is null, empty,
    all zero or contains a null or non-finite value. Only vectors of the same dimension are compared. Duplicate ids
    are deduplicated by keeping the lexicographically smallest vector. Queries with no candidates produce no rows.

    Each task holds about ``panel_blocks * query_block`` queries in memory. Block and panel sizes do not affect
    the result.
    """
    if min(k, query_block, corpus_block, panel_blocks) < 1:
        raise ValueError("k and the sizes of blocks and panels must be at least 1")
    packed_queries, num_query_blocks = _build_blocks(queries, query_block)
    packed_corpus, num_corpus_blocks = _build_blocks(corpus, corpus_block)
    num_partitions = get_shuffle_partitions(corpus)
    num_panels = math.ceil(num_query_blocks / panel_blocks)
    num_lanes = min(num_corpus_blocks, math.ceil(num_partitions / num_panels))
    packed_queries = packed_queries.withColumns(
        {
            "panel": col("block") % num_panels,
            "lane": _explode_range(num_lanes),
            "asks": lit(True),
        }
    )
    packed_corpus = packed_corpus.withColumns(
        {
            "panel": _explode_range(num_panels),
            "lane": col("block") % num_lanes,
            "asks": lit(False),
        }
    )
    # Compute cost is panel size times lane size, so each pair gets its own partition regardless of its size in bytes.
    partitioned = packed_queries.unionByName(packed_corpus).repartitionById(
        num_panels * num_lanes, col("panel") * num_lanes + col("lane")
    )
    partitioned = partitioned.sortWithinPartitions(*_SEARCH_KEYS, desc("asks"))
    candidates = partitioned.mapInArrow(
        partial(_search_top_k, k=k), "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
