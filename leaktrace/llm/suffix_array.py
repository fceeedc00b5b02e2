"""Build a distributed suffix array over many symbol sequences and use it to find repeated substrings.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993) and sorted. Suffixes that share a prefix then form
a contiguous interval, in which the longest common prefix (LCP) of adjacent suffixes is at least as long as that
prefix. The deepest interval that a suffix shares with an earlier one gives the longest previous match at its
position (Crochemore and Ilie, 2008).

No step collects all suffixes with the same first symbol, so the symbol distribution may be arbitrarily skewed.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    collect_list,
    count_if,
    element_at,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from leaktrace.operators.joins import skew_join
from leaktrace.operators.ordering import with_previous
from leaktrace.sources.workspace import materialize, materialize_with_metric

_SWEEP_SCHEMA = "slot long, position long, initial long, lcp long, run long, source long, exposed boolean"


def _append_rank(suffixes: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Append a rank ordered by ``keys`` to ``ranks``, and return the result with the maximum sequence length."""
    sorted_keys = (
        suffixes.select(*keys)
        .distinct()
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    ranked = skew_join(
        suffixes, sorted_keys.withColumn("rank", monotonically_increasing_id()), keys
    )
    ranks = array_append("ranks", col("rank")).alias("ranks")
    materialized, max_length = materialize_with_metric(
        ranked.select("position", "start", "end", "head", ranks),
        F.max(_sequence_length()),
    )
    return materialized, max_length or 0


def _sequence_length() -> Column:
    return col("end") - col("start")


def rank_suffixes(symbols: DataFrame, head: int) -> DataFrame:
    """Return each suffix with its first ``head`` symbols and its sort key, ``ranks``.

    ``ranks[k]`` orders the first ``head * 2**k`` symbols. Once that prefix covers a whole sequence, the sequence is
    excluded from later passes, so short sequences are not reprocessed along with long ones.
    """
    sequence_window = Window.partitionBy("start").orderBy("position")
    first_symbols = collect_list("symbol").over(
        sequence_window.rowsBetween(0, head - 1)
    )
    prefixes = symbols.select("position", "start", "end", first_symbols.alias("head"))
    suffixes, max_length = _append_rank(
        prefixes.withColumn("ranks", array().cast("array<long>")), ["head"]
    )
    finished, prefix_length = [], head
    while prefix_length < max_length:
        finished.append(suffixes.filter(_sequence_length() <= prefix_length))
        rank = element_at("ranks", -1)
        rank_pair = {
            "front": rank,
            "back": lead(rank, prefix_length, -1).over(sequence_window),
        }
        suffixes, _ = _append_rank(
            suffixes.filter(_sequence_length() > prefix_length).withColumns(rank_pair),
            list(rank_pair),
        )
        prefix_length *= 2
    return reduce(DataFrame.unionByName, finished, suffixes)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(matches, False), False) - 1


def _extend_lcp(pairs: DataFrame, head: int) -> tuple[DataFrame, int]:
    """Extend ``lcp`` by the known common prefix of the remaining suffixes ``a`` and ``b``.

    Each comparison uses the deepest matching rank, which at least halves the length left to match.
    """
    depth = _common_prefix_length(col("a.ranks"), col("b.ranks"))
    matched_length = when(depth > 0, head * F.pow(2, depth - 1).cast("long"))
    extended_lcp = col("lcp") + matched_length.otherwise(
        _common_prefix_length(col("a.head"), col("b.head"))
    )
    can_extend = ((depth > 0) & (extended_lcp < col("limit"))).eqNullSafe(True)
    updates = {"lcp": least(extended_lcp, "limit"), "open": can_extend}
    return materialize_with_metric(
        pairs.withColumns(updates).drop("a", "b"), count_if("open")
    )


def build_suffix_array(
    symbols: DataFrame, head: int = 16, block_bits: int = 16
) -> DataFrame:
    """Return each suffix's ``slot`` in sorted order and its ``lcp`` with the preceding suffix.

    ``symbols`` has one row per ``position`` with its ``symbol``. A sequence occupies consecutive positions in
    ``[start, end)``. Slots are increasing but not consecutive, and equal suffixes are ordered by position hash.
    """
    suffixes = rank_suffixes(symbols, head)
    sort_keys = ["ranks", xxhash64("position")]
    sorted_suffixes = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    suffix_struct = struct(
        "position", (col("end") - col("position")).alias("size"), "head", "ranks"
    )
    slots = materialize(
        sorted_suffixes.select(
            monotonically_increasing_id().alias("slot"),
            col("head")[0].alias("symbol"),
            suffix_struct.alias("a"),
        )
    )
    adjacent_pairs = with_previous(
        slots, ["symbol"], ["slot"], shiftright("slot", block_bits), "a", "b"
    ).select(
        "slot",
        "a.position",
        xxhash64("symbol").alias("initial"),
        col("b.position").alias("other"),
        lit(0).alias("lcp"),
        least("a.size", zeroifnull("b.size")).alias("limit"),
        "a",
        "b",
    )
    pairs, num_unfinished = _extend_lcp(adjacent_pairs, head)
    finished = []
    while num_unfinished:
        finished.append(pairs.filter(~col("open")))
        pairs = pairs.filter("open")
        for side, position_col in (("a", "position"), ("b", "other")):
            suffix_lookup = suffixes.filter(_sequence_length() > head).select(
                col("position").alias("ahead"), suffix_struct.alias(side)
            )
            pairs = (
                pairs.withColumn("ahead", col(position_col) + col("lcp"))
                .join(suffix_lookup, "ahead")
                .drop("ahead")
            )
        pairs, num_unfinished = _extend_lcp(pairs, head)
    return reduce(DataFrame.unionByName, finished, pairs).select(
        "slot", "position", "initial", "lcp"
    )


def _find_nearest_earlier_suffix(positions: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """For each suffix, return the LCP and position of the nearest preceding entry that starts earlier, or (0, -1)."""
    matches, stack = [], []
    for position, lcp in zip(positions.tolist(), lcps.tolist(), strict=True):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        matches.append((lcp, stack[-1][0]) if stack else (0, -1))
        stack.append((position, lcp if stack else math.inf))
    return np.array(matches, np.int64).T


def _sweep(block: pa.Table) -> pa.Table:
    """Find the longest previous matches within one block of the suffix array.

    A suffix is ``exposed`` if its interval may cross a block boundary with no earlier-starting suffix in between.
    The exposed suffixes and their LCPs form a much shorter array, which is used to resolve cross-block matches.
    """
    block = block.sort_by("slot")
    positions, initials, lcps, match_lengths, sources = (
        block[name].to_numpy().copy()
        for name in ("position", "initial", "lcp", "run", "source")
    )
    preceding = _find_nearest_earlier_suffix(positions, lcps)
    following = _find_nearest_earlier_suffix(positions[::-1], np.roll(lcps, -1)[::-1])[
        :, ::-1
    ]
    is_exposed = np.zeros(len(positions), bool)
    for (match_length, source), boundary_initial in (
        (preceding, initials[0]),
        (following, initials[-1]),
    ):
        is_longer = match_length > match_lengths
        match_lengths[is_longer], sources[is_longer] = (
            match_length[is_longer],
            source[is_longer],
        )
        is_exposed |= (source < 0) & (initials == boundary_initial)
    lcps[is_exposed] = np.minimum.reduceat(
        lcps, np.append(0, np.flatnonzero(is_exposed)[:-1] + 1)
    )
    columns = [
        block["slot"],
        positions,
        initials,
        lcps,
        match_lengths,
        sources,
        is_exposed,
    ]
    return pa.table(
        columns, ["slot", "position", "initial", "lcp", "run", "source", "exposed"]
    )


def find_longest_previous_matches(
    suffix_array: DataFrame, block_bits: int = 16
) -> DataFrame:
    """Return the length (``run``) and start (``source``) of the longest previous match at each ``position``.

    ``suffix_array`` comes from :func:`build_suffix_array`. The first occurrence of each symbol is omitted. Each task
    processes up to ``2**block_bits`` suffixes at a time.
    """
    slots = suffix_array.withColumns(
        {
            "block": shiftright("slot", block_bits),
            "run": lit(0).cast("long"),
            "source": lit(-1).cast("long"),
        }
    )
    block_matches = materialize(
        slots.groupBy("block").applyInArrow(_sweep, _SWEEP_SCHEMA)
    )
    cross_block_matches = (
        block_matches.filter("exposed")
        .groupBy("initial")
        .applyInArrow(_sweep, _SWEEP_SCHEMA)
    )
    matches = block_matches.filter(~col("exposed")).unionByName(cross_block_matches)
    return matches.filter(col("run") > 0).select("position", "run", "source")
