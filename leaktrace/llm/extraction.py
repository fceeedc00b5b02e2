"""Main text extraction from web pages, using a wrapper (page template) inferred from all pages of each host.

Each task aligns its own pages and only the wrappers are shuffled, so inference tolerates arbitrary skew by host.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    to_json,
    when,
    xxhash64,
)

from leaktrace.llm.arrays import slice_batches
from leaktrace.llm.article import get_article_block_indices
from leaktrace.llm.documents import sanitize_text
from leaktrace.llm.markup import tokenize
from leaktrace.llm.wrappers import Pattern, build_page_pattern
from leaktrace.operators.joins import skew_join, semi_join
from leaktrace.sources.workspace import materialize, materialize_with_metric

# Wrapper size limit for aligning full pages. Hosts that exceed it are realigned with no limit, excluding paths that
# occur in only one page. Those paths are recovered from the page itself at extraction time.
MAX_PATTERNS = 1000
# Number of salt buckets in the first stage of merging a host's partial wrappers.
_MERGE_GROUPS = 32


def _url_host() -> Column:
    authority_regex = r"^(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)"
    return lower(regexp_extract(sanitize_text("url"), authority_regex, 1)).alias("host")


def _path(parent_path: int, part: Pattern) -> int:
    """Hash the labels from the root down to ``part``. Groups are skipped because they depend on the alignment."""
    return (
        parent_path
        if part.is_group
        else xxhash.xxh3_64_intdigest(f"{parent_path}/{part.label}".encode()) >> 1
    )


def _collect_paths(pattern: Pattern, path: int = 0) -> set[int]:
    return {path}.union(
        *(_collect_paths(part, _path(path, part)) for part in pattern.parts)
    )


def _extract_page_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        paths = [
            list(_collect_paths(build_page_pattern(tokenize(page))[0]))
            for page in batch["html"].to_pylist()
        ]
        yield pa.record_batch(
            {"host": batch["host"], "paths": pa.array(paths, pa.list_(pa.int64()))}
        )


def _find_shared_paths(pages: DataFrame) -> DataFrame:
    """Return the paths that occur in at least two pages of each ``host``, as a JSON array in ``shared``."""
    paths = pages.mapInArrow(_extract_page_paths, "host string, paths array<long>")
    path_counts = (
        paths.select("host", explode("paths").alias("path"))
        .groupBy("host", "path")
        .count()
    )
    shared_paths = collect_list(when(col("count") > 1, col("path")))
    return path_counts.groupBy("host").agg(to_json(shared_paths).alias("shared"))


def _prune_to_shared_paths(
    pattern: Pattern, shared_paths: set[int], path: int = 0
) -> Pattern:
    """Return ``pattern`` without the parts no other page can match. A group matches only if all its members do."""

    def is_shared(part: Pattern) -> bool:
        return (
            all(map(is_shared, part.parts))
            if part.is_group
            else _path(path, part) in shared_paths
        )

    shared_parts = filter(is_shared, pattern.parts)
    return replace(
        pattern,
        parts=[
            _prune_to_shared_paths(part, shared_paths, _path(path, part))
            for part in shared_parts
        ],
    )


def _iter_page_patterns(
    pages: pa.Array, shared_paths_json: str | None
) -> Iterator[Pattern]:
    shared_paths = (
        None if shared_paths_json is None else set(json.loads(shared_paths_json))
    )
    for page in pages:
        pattern, _ = build_page_pattern(tokenize(page.as_py()))
        yield (
            pattern
            if shared_paths is None
            else _prune_to_shared_paths(pattern, shared_paths)
        )


def _merge_patterns(patterns: Iterable[Pattern], max_size: int | None) -> str | None:
    """Merge ``patterns`` into one wrapper and return it as JSON, or None if it exceeds ``max_size``."""
    patterns = iter(patterns)
    wrapper = next(patterns)
    while max_size is None or wrapper.size() <= max_size:
        if (pattern := next(patterns, None)) is None:
            return wrapper.to_json()
        wrapper.absorb(pattern)
    return None


def _build_host_wrappers(pages: DataFrame, max_size: int | None = None) -> DataFrame:
    """Align each host's pages on their ``shared`` paths (all paths if null). Wrappers over ``max_size`` are null."""

    def build_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_host = (
                pa.table(batch)
                .group_by(["host", "shared"], use_threads=False)
                .aggregate([("html", "list")])
            )
            wrappers = [
                _merge_patterns(
                    _iter_page_patterns(host_pages.values, shared_paths_json.as_py()),
                    max_size,
                )
                for host_pages, shared_paths_json in zip(
                    by_host["html_list"], by_host["shared"], strict=True
                )
            ]
            yield from pa.table(
                {"host": by_host["host"], "wrapper": pa.array(wrappers, pa.string())}
            ).to_batches()

    def merge(partial_wrappers: pa.Table) -> pa.Table:
        serialized = partial_wrappers["wrapper"].to_pylist()
        wrapper = (
            None
            if None in serialized
            else _merge_patterns(map(Pattern.from_json, sorted(serialized)), max_size)
        )
        return pa.table(
            {
                "host": partial_wrappers["host"].slice(0, 1),
                "wrapper": pa.array([wrapper], pa.string()),
            }
        )

    schema = "host string, wrapper string"
    salted = pages.mapInArrow(build_partial_wrappers, schema).withColumn(
        "salt", pmod(xxhash64("wrapper"), lit(_MERGE_GROUPS))
    )
    return (
        salted.groupBy("host", "salt")
        .applyInArrow(merge, schema)
        .groupBy("host")
        .applyInArrow(merge, schema)
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host``, serialized as JSON for :meth:`Pattern.from_json`.

    A wrapper covers everything shared by at least two of the host's pages, regardless of size. Pages whose ``url`` is
    null or has no host are grouped under the empty host. Wrappers are eagerly materialized in the shared directory.
    """
    host_pages = pages.select(_url_host(), sanitize_text("html"))
    is_oversized = col("wrapper").isNull()
    unpruned_pages = host_pages.withColumn("shared", lit(None).cast("string"))
    wrappers, n_oversized = materialize_with_metric(
        _build_host_wrappers(unpruned_pages, MAX_PATTERNS), count_if(is_oversized)
    )
    if not n_oversized:
        return wrappers
    shared_paths = materialize(
        _find_shared_paths(
            semi_join(host_pages, wrappers.filter(is_oversized).select("host"))
        )
    )
    return wrappers.filter(~is_oversized).unionByName(
        materialize(_build_host_wrappers(skew_join(host_pages, shared_paths, ["host"])))
    )


def extract_page_text(page: str, wrapper: Pattern | None = None) -> str:
    """Extract the article, one line per block. Content the wrapper does not cover is classified from the page alone."""
    pattern, blocks = build_page_pattern(tokenize(page))
    if wrapper:
        pattern.absorb(wrapper)
    return "\n".join(blocks[index] for index in get_article_block_indices(pattern))


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        encoded = pc.dictionary_encode(batch["wrapper"], null_encoding="encode")
        wrappers = [
            wrapper_json and Pattern.from_json(wrapper_json)
            for wrapper_json in encoded.dictionary.to_pylist()
        ]
        pages = zip(batch["html"].to_pylist(), encoded.indices.to_pylist(), strict=True)
        texts = [extract_page_text(page, wrappers[index]) for page, index in pages]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return the article ``text`` of each ``(page_id, url, html)`` row and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Null, empty and boilerplate-only pages produce empty text. IDs and URLs are preserved, including nulls
    and duplicates, and empty input returns no rows. ``wrappers`` may come from an earlier crawl; by default they
    are inferred from ``pages``.
    """
    wrappers = (
        infer_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    host_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        _url_host(),
        sanitize_text("html"),
    )
    extracted = skew_join(host_pages, wrappers, ["host"], "left").mapInArrow(
        _extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
