"""Exact Jaccard similarity join of token sets using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups. Each group is split into blocks of bounded size, stored with the union of
their tokens. A set's overlap with that union is an upper bound on its overlap with any member, so it is compared
with the members only if the bound is high enough.

Prefix filtering avoids comparing each set with every group. A set's *probes* are the tokens left after dropping
just under a fraction ``level`` of them, most frequent first. Two sets with similarity of at least ``level`` must
share a probe. Each set therefore queries only the groups indexed under its probes, and boilerplate does not cause
comparisons between groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leaktrace.llm.arrays import from_list_array, list_parent_indices
from leaktrace.operators.graphs import with_connected_component
from leaktrace.operators.joins import skew_join, with_totals
from leaktrace.sources.workspace import materialize

# Intersection sizes are computed by multiplying binary matrices, in chunks of this many token columns.
_INCIDENCE_COLUMNS = 4096


@dataclass(frozen=True)
class BlockSize:
    """Approximate block capacity in ``sets`` or ``tokens``, whichever limit is reached first."""

    sets: int = 512
    tokens: int = 1 << 17

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by a group's sets that match ``condition``."""
        total_tokens = F.sum(when(condition, col("size")))
        return ceil(
            greatest(count_if(condition) / self.sets, total_tokens / self.tokens)
        )


class SetBlock(NamedTuple):
    """A block of sets in columnar form. ``tokens[i]`` belongs to the set at index ``rows[i]``."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_arrow(cls, sets: pa.StructArray) -> SetBlock:
        ids, copies, token_lists = sets.flatten()
        tokens, offsets = from_list_array(token_lists)
        return cls(
            ids.to_numpy(),
            copies.to_numpy(),
            np.diff(offsets),
            list_parent_indices(offsets),
            tokens,
        )


def _incidence_matrix(
    rows: np.ndarray,
    columns: np.ndarray,
    num_rows: int,
    start_column: int,
    num_columns: int,
) -> np.ndarray:
    in_range = (columns >= start_column) & (columns < start_column + num_columns)
    matrix = np.zeros((num_rows, num_columns), np.float32)
    matrix[rows[in_range], columns[in_range] - start_column] = 1
    return matrix


def match_block(
    queries: SetBlock, members: SetBlock, token_union: np.ndarray, level: Fraction
) -> np.ndarray:
    """Return a query-by-member mask of pairs with Jaccard similarity of at least ``level``, excluding self-matches.

    Queries with too little overlap with ``token_union`` are pruned before comparison.
    """
    adjacency = np.zeros((len(queries.ids), len(members.ids)), bool)
    union_indices = np.minimum(
        np.searchsorted(token_union, queries.tokens), len(token_union) - 1
    )
    hits = token_union[union_indices] == queries.tokens
    overlap_bounds = np.bincount(queries.rows[hits], minlength=len(queries.ids))
    is_candidate = (
        overlap_bounds * level.denominator
        >= np.maximum(queries.sizes, members.sizes.min()) * level.numerator
    )
    if not is_candidate.any():
        return adjacency

    hits &= is_candidate[queries.rows]
    is_queried = np.bincount(union_indices[hits], minlength=len(token_union)) > 0
    columns = np.where(is_queried, np.cumsum(is_queried) - 1, -1)
    num_columns = is_queried.sum()
    query_entries = (
        (np.cumsum(is_candidate) - 1)[queries.rows[hits]],
        columns[union_indices[hits]],
        is_candidate.sum(),
    )
    member_entries = (
        members.rows,
        columns[np.searchsorted(token_union, members.tokens)],
        len(members.ids),
    )
    intersection_sizes = np.zeros((is_candidate.sum(), len(members.ids)), np.int64)
    for start_column in range(0, num_columns, _INCIDENCE_COLUMNS):
        chunk = start_column, min(_INCIDENCE_COLUMNS, num_columns - start_column)
        intersection_sizes += (
            _incidence_matrix(*query_entries, *chunk)
            @ _incidence_matrix(*member_entries, *chunk).T
        ).astype(np.int64)
    union_sizes = (
        np.add.outer(queries.sizes[is_candidate], members.sizes) - intersection_sizes
    )
    adjacency[is_candidate] = (
        intersection_sizes * level.denominator >= union_sizes * level.numerator
    )
    return adjacency & (queries.ids[:, None] != members.ids)


def _summarise_links(
    adjacency: np.ndarray, queries: SetBlock, members: SetBlock, is_same_block: bool
) -> np.ndarray:
    """Reduce matching pairs to a spanning forest with link counts, as ``(set, root, links)`` rows."""
    sentinel = np.iinfo(np.int64).max
    query_roots = queries.ids
    while True:
        member_roots = np.minimum(
            members.ids, np.where(adjacency, query_roots[:, None], sentinel).min(axis=0)
        )
        updated_roots = np.minimum(
            query_roots, np.where(adjacency, member_roots, sentinel).min(axis=1)
        )
        if np.array_equal(updated_roots, query_roots):
            break
        query_roots = updated_roots
    # A block compared with itself already has each link in both directions, so avoid double counting.
    reverse_counts = queries.copies @ adjacency * (not is_same_block)
    query_rows = np.column_stack(
        [queries.ids, query_roots, adjacency @ members.copies]
    )[adjacency.any(axis=1)]
    return np.concatenate(
        [
            query_rows,
            np.column_stack([members.ids, member_roots, reverse_counts])[
                adjacency.any(axis=0)
            ],
        ]
    )


def _compare_blocks(
    query_blocks: DataFrame,
    blocks: DataFrame,
    target_block_ids: Column,
    level: Fraction,
) -> DataFrame:
    """Compare each query block with the blocks of its group listed in ``target_block_ids``."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((0, 3), np.int64)]
            for queries, members, token_union, is_same_block in zip(
                *batch.columns, strict=True
            ):
                queries = SetBlock.from_arrow(queries.values)
                members = SetBlock.from_arrow(members.values)
                if (
                    adjacency := match_block(
                        queries, members, token_union.values.to_numpy(), level
                    )
                ).any():
                    links.append(
                        _summarise_links(
                            adjacency, queries, members, is_same_block.as_py()
                        )
                    )
            yield pa.record_batch(list(np.concatenate(links).T), ["a", "b", "links"])

    queries = query_blocks.select(
        "group",
        col("block").alias("home"),
        explode(target_block_ids).alias("block"),
        col("sets").alias("queries"),
    )
    block_pairs = queries.join(
        blocks.select("group", "block", "sets", "union").hint("merge"),
        ["group", "block"],
    )
    is_same_block = col("home") == col("block")
    block_pairs = block_pairs.filter(~is_same_block | (F.size("sets") > 1)).select(
        "queries", "sets", "union", is_same_block.alias("is_same")
    )
    return materialize(
        block_pairs.mapInArrow(compare_batches, "a long, b long, links long")
    )


def _find_shared_probes(sets: DataFrame, level: Fraction) -> DataFrame:
    """Return each set's probes that occur in other sets, with a fingerprint (``pattern``) of all its shared tokens."""
    set_tokens = sets.select("set_id", "size", explode("tokens").alias("token"))
    shared_tokens = skew_join(
        set_tokens,
        set_tokens.groupBy("token").count().filter(col("count") > 1),
        ["token"],
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "token")
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "shared": count("*"),
        "low": bit_xor("token"),
        "high": bit_xor(xxhash64("token")),
    }
    pattern = struct(
        *(
            aggregate.over(set_window).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
    ranked = shared_tokens.withColumns(
        {"place": row_number().over(frequency_window).cast("long"), "pattern": pattern}
    )
    is_probe = col("place") * level.denominator >= col("size") * level.numerator
    return ranked.filter(is_probe).select("set_id", "size", "token", "pattern")


def _assign_groups(probes: DataFrame) -> DataFrame:
    """Assign each set to one group as a member, and to the other groups it must query as a visitor.

    A set belongs to the group of its most frequent probe, which near-duplicates tend to share. Sets only visit
    groups whose probe ranks higher by frequency than their own group's, so each pair is compared once.
    """
    own_group = F.max(struct("probed", "token")).over(Window.partitionBy("set_id"))
    probes = with_totals(probes, ["token"], probed=count("*")).filter(col("probed") > 1)
    probes = materialize(probes.withColumn("own", own_group))
    matrix = probes.select("token", col("own").alias("listed")).distinct()
    candidates = skew_join(probes, matrix, ["token"]).filter(
        col("listed") >= col("own")
    )
    is_member = (col("listed") == col("own")).alias("is_member")
    return candidates.select(
        "set_id", "size", col("listed.token").alias("group"), is_member
    ).distinct()


def _pack_blocks(
    assignments: DataFrame, sets: DataFrame, block_id: Column
) -> DataFrame:
    assigned_sets = skew_join(
        assignments.withColumn("block", block_id), sets.drop("size"), ["set_id"]
    )
    blocks = assigned_sets.groupBy("group", "block", "member_blocks", "visitor_blocks")
    return blocks.agg(collect_list(struct("set_id", "copies", "tokens")).alias("sets"))


def _find_unlinked_assignments(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Return the assignments outside the largest connected component of each group with multiple member blocks."""
    multi_block = assignments.filter(col("member_blocks") > 1)
    links = skew_join(
        links, multi_block.select(col("set_id").alias("a")), ["a"], "left_semi"
    )
    labelled = materialize(
        with_connected_component(multi_block, "set_id", links, "component")
    )
    component_sizes = labelled.groupBy("group", "component").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    return materialize(
        skew_join(labelled, largest, ["group", "component"], "left_anti")
    )


def _build_groups(
    sets: DataFrame, probes: DataFrame, size: BlockSize
) -> tuple[DataFrame, DataFrame]:
    """Return the group assignments and the blocks with their token unions. Member blocks precede visitor blocks."""
    is_member = col("is_member")
    set_hash = xxhash64("set_id")
    block_counts = {
        "member_blocks": size.blocks(is_member),
        "visitor_blocks": size.blocks(~is_member),
    }
    assignments = materialize(
        with_totals(materialize(_assign_groups(probes)), ["group"], **block_counts)
    )
    num_member_blocks = col("member_blocks")
    block_id = when(is_member, pmod(set_hash, num_member_blocks)).otherwise(
        num_member_blocks + pmod(set_hash, "visitor_blocks")
    )
    token_union = sort_array(array_distinct(flatten("sets.tokens")))
    return assignments, materialize(
        _pack_blocks(assignments, sets, block_id).withColumn("union", token_union)
    )


def spanning_links(
    sets: DataFrame, level: Fraction, size: BlockSize = BlockSize()
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

    ``sets`` has ``set_id``, ``size``, ``copies`` and distinct ``tokens``. A group's blocks are first compared along
    a binary tree. Only sets left outside the largest component are then compared with every block, so a large
    cluster of near-duplicates takes linear time.
    """
    assignments, blocks = _build_groups(
        sets, materialize(_find_shared_probes(sets, level).drop("pattern")), size
    )
    member_block_id = col("block") % col("member_blocks")
    links = _compare_blocks(
        blocks,
        blocks,
        array_distinct(array(member_block_id, shiftright(member_block_id, 1))),
        level,
    )
    unlinked = with_totals(
        _find_unlinked_assignments(assignments, links),
        ["group"],
        stray_blocks=size.blocks(lit(True)),
    )
    unlinked = _pack_blocks(
        unlinked, sets, -1 - pmod(xxhash64("set_id"), "stray_blocks")
    )
    all_block_ids = sequence(lit(0), col("member_blocks") + col("visitor_blocks") - 1)
    return links.unionByName(_compare_blocks(unlinked, blocks, all_block_ids, level))


def counted_links(
    sets: DataFrame, level: Fraction, size: BlockSize = BlockSize()
) -> DataFrame:
    """Like :func:`spanning_links`, but summing ``links`` by ``a`` gives the total copies of the sets similar to it.

    Counting requires comparing every pair of blocks in a group. However, equal-sized sets that differ only in
    exclusive tokens have the same similarity to every other set, so only one representative per equivalence class
    is compared. This reduces a million documents generated from one template to a few sets.
    """
    probes = materialize(_find_shared_probes(sets, level))
    patterns = (
        probes.select("set_id", "size", "pattern")
        .distinct()
        .join(sets.select("set_id", "copies"), "set_id")
    )
    equivalent_sets = materialize(
        with_totals(
            patterns,
            ["size", "pattern"],
            first=F.min("set_id"),
            together=F.sum("copies"),
        )
    )
    is_representative = col("set_id") == col("first")
    representatives = equivalent_sets.filter(is_representative).select(
        "set_id", col("together").alias("copies")
    )
    representative_sets = sets.drop("copies").join(representatives, "set_id")
    _, blocks = _build_groups(
        representative_sets,
        probes.drop("pattern").join(representatives, "set_id", "left_semi"),
        size,
    )
    links = _compare_blocks(
        blocks,
        blocks,
        sequence(lit(0), least("block", col("member_blocks") - 1)),
        level,
    )

    link_totals = links.groupBy(col("a").alias("first")).agg(
        F.sum("links").alias("links")
    )
    inherited_links = skew_join(
        equivalent_sets.filter(~is_representative), link_totals, ["first"]
    ).select("set_id", "first", "links")
    num_shared = col("pattern.shared")
    intra_class_matches = equivalent_sets.filter(
        num_shared * level.denominator
        >= (2 * col("size") - num_shared) * level.numerator
    )
    return links.union(inherited_links).union(
        intra_class_matches.select("set_id", "first", col("together") - col("copies"))
    )
