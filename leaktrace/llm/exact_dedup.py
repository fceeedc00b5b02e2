"""Exact deduplication using content-defined chunking.

A chunk boundary is placed wherever the hash of the preceding eight bytes falls below a threshold, so a passage is
chunked the same way in every text that contains it. Chunks are deduplicated by content, which gives each a verified
ID, and two texts are equal if and only if their recipes (ordered lists of chunk IDs) are equal. Full texts are never
shuffled: chunks are shuffled once, after map-side deduplication.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from leaktrace.llm.arrays import byte_windows, slice_batches
from leaktrace.llm.documents import doc_id, sanitize_text
from leaktrace.llm.words import GOLDEN_GAMMA
from leaktrace.operators.joins import skew_join, with_totals
from leaktrace.sources.workspace import materialize, materialize_with_count

_WHITESPACE_BYTES = string.whitespace.encode()


@dataclass(frozen=True)
class Chunker:
    """Splits data into chunks of ``least`` to ``most`` bytes (mean ``least + spacing``) with ``bits``-bit digests."""

    least: int = 256
    spacing: int = 1024
    most: int = 8192
    bits: int = 63

    def __post_init__(self) -> None:
        if not (
            0 < self.least <= self.most and self.spacing > 1 and 0 < self.bits < 64
        ):
            raise ValueError(f"cannot cut chunks with {self}")

    def cut(self, data: bytes) -> list[bytes]:
        candidates = (
            np.flatnonzero(byte_windows(data) * GOLDEN_GAMMA < 2**64 // self.spacing)
            + 8
        )
        boundaries = [0]
        for offset in [*candidates.tolist(), len(data)]:
            boundaries.extend(range(boundaries[-1] + self.most, offset, self.most))
            if offset - boundaries[-1] >= self.least or boundaries[-1] < offset == len(
                data
            ):
                boundaries.append(offset)
        return [data[start:end] for start, end in pairwise(boundaries)]

    def digest(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.bits)


def _chunk_documents(docs: DataFrame, chunker: Chunker, with_bytes: bool) -> DataFrame:
    """Return each row's chunk ``digests``, plus the raw ``chunks`` if ``with_bytes`` is set."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = [
                text.translate(None, _WHITESPACE_BYTES)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            chunks = [chunker.cut(text) for text in texts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "length": pc.utf8_length(batch["text"]).cast(pa.int64()),
                    "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                    "digests": pa.array(
                        [list(map(chunker.digest, row)) for row in chunks],
                        pa.list_(pa.int64()),
                    ),
                    "chunks": pa.array(
                        chunks if with_bytes else [None] * len(chunks),
                        pa.list_(pa.binary()),
                    ),
                }
            )

    schema = "doc_id long, length long, text_sha256 string, digests array<long>, chunks array<binary>"
    return docs.select(doc_id(), sanitize_text()).mapInArrow(chunk_batches, schema)


def _explode_chunks(docs: DataFrame, chunker: Chunker) -> DataFrame:
    indexed_chunk = posexplode(
        arrays_zip(col("digests").alias("digest"), col("chunks").alias("bytes"))
    )
    exploded = _chunk_documents(docs, chunker, with_bytes=True).select(
        "doc_id", "text_sha256", indexed_chunk.alias("place", "chunk")
    )
    return exploded.select("doc_id", "text_sha256", "place", "chunk.*")


def _resolve_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Number the distinct chunks that share a digest and collect these variants per document, in chunk order."""
    variant = row_number().over(Window.partitionBy("digest").orderBy("bytes"))
    variants = (
        chunks.select("digest", "bytes").distinct().withColumn("variant", variant)
    )
    by_document = skew_join(chunks, variants, ["digest", "bytes"]).groupBy(
        "doc_id", "text_sha256"
    )
    return by_document.agg(
        sort_array(collect_set(struct("place", "variant")))["variant"].alias("variants")
    )


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each row's ``recipe``: the ordered chunk IDs of its text with whitespace removed.

    Chunks that share a digest are compared byte by byte. If they are equal, the digest is their ID. Hash collisions
    are disambiguated by a number in the recipe's ``variants``, so equal recipes always imply equal texts.
    """
    distinct_chunks = (
        _explode_chunks(docs, chunker).select("digest", "bytes").distinct()
    )
    collisions, n_collisions = materialize_with_count(
        distinct_chunks.groupBy("digest").count().filter(col("count") > 1)
    )
    doc_digests = _chunk_documents(docs, chunker, with_bytes=False)
    if n_collisions:
        colliding_chunks = materialize(
            skew_join(
                _explode_chunks(docs, chunker), collisions, ["digest"], "left_semi"
            )
        )
        doc_digests = skew_join(
            doc_digests,
            _resolve_digest_collisions(colliding_chunks),
            ["doc_id", "text_sha256"],
            "left",
        )
    else:
        doc_digests = doc_digests.withColumn("variants", lit(None).cast("array<int>"))
    return doc_digests.select(
        "doc_id", "length", "text_sha256", struct("digests", "variants").alias("recipe")
    )


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group texts that are equal ignoring ASCII whitespace and return each row's canonical ID as ``keep_id``.

    The canonical document has the most code points; ties go to the smallest ID, nulls last. Null, empty and blank
    texts are equal. Every row counts towards ``group_size``, and every row with the canonical ID is marked ``kept``,
    even if that ID is duplicated. Texts may have any length, and empty input returns no rows.
    """
    priority = struct(-col("length"), col("doc_id").isNull(), "doc_id")
    recipes = materialize(build_chunk_recipes(docs, chunker))
    grouped = with_totals(
        recipes, ["recipe"], keep_id=F.min(priority)["doc_id"], group_size=count("*")
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return grouped.select(
        "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
    )
