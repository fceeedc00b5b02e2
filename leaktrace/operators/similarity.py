"""Set similarity join that avoids an all-pairs comparison.

Two sets reach a Jaccard similarity ``t`` only if they share at least ``t`` of the larger and ``2t / (1 + t)`` of
the smaller one. Prefix filtering drops each set's most frequent members, up to just below that fraction, so that
similar sets still share one of the remaining rare members (Xiao, Wang, Lin and Yu, 2008). The resulting candidate
pairs are then verified against the full sets.

When sets are drawn from a small universe, even their rarest members are frequent. If some false negatives are
acceptable, such sets become candidates only if they also match in an LSH band of their MinHash signatures
(Broder, 1997).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from leaktrace.operators.joins import skew_join, fan_out_join, with_totals
from leaktrace.operators.sets import FINGERPRINT_COLUMNS, fingerprint_sets
from leaktrace.sources.workspace import materialize

# Extend the prefix by one member for every _SPARE_EVERY members in the set. This prevents large sets, which are
# expensive to verify, from becoming candidates through one or two members that they share by chance.
_SPARE_EVERY = 16
_HASHES_PER_BAND = 3


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _with_prefix_cutoffs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members found in multiple sets and add each set's ``as_smaller`` and ``as_larger`` prefix cutoffs.

    A cutoff holds the highest member frequency in the prefix (``holders``) and the number of ``skipped`` members.
    Members of equal frequency are kept or dropped together, so only a set's distinct frequencies are sorted.
    """
    shared_members = materialize(
        with_totals(sets, ["member"], holders=count("*")).filter(col("holders") > 1)
    )
    size = col("size")
    running_count = col("so_far")
    prefix_conditions = {
        "as_smaller": _meets_threshold(
            running_count + floor(size / _SPARE_EVERY),
            size,
            2 * threshold / (1 + threshold),
        ),
        "as_larger": _meets_threshold(running_count, size, threshold),
    }
    cutoff = struct("holders", (running_count - col("count")).alias("skipped"))
    cutoffs = (
        shared_members.groupBy("key", "size", "holders")
        .count()
        .withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy("key").orderBy(desc("holders"))),
        )
        .groupBy("key")
        .agg(
            *(
                F.max(when(in_prefix, cutoff)).alias(role)
                for role, in_prefix in prefix_conditions.items()
            )
        )
    )
    return skew_join(shared_members, cutoffs, ["key"])


def _select_prefix_members(
    members: DataFrame, cutoff_col: str, alias: str
) -> DataFrame:
    prefix_members = members.filter(col("holders") <= col(f"{cutoff_col}.holders"))
    return prefix_members.select(
        "member", struct("size", "key", f"{cutoff_col}.skipped").alias(alias)
    )


def _band_count(threshold: Fraction, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at ``threshold``."""
    return (
        math.ceil(math.log(miss_rate, 1 - threshold**_HASHES_PER_BAND))
        if threshold < 1
        else 1
    )


def _minhash_bands(sets: DataFrame, num_bands: int) -> DataFrame:
    min_hashes = [
        F.min(xxhash64("band", lit(seed), "member")) for seed in range(_HASHES_PER_BAND)
    ]
    banded = sets.withColumn("band", explode(sequence(lit(1), lit(num_bands)))).groupBy(
        "key", "band"
    )
    return (
        banded.agg(xxhash64(*min_hashes).alias("hash"))
        .groupBy("key")
        .agg(collect_list("hash").alias("bands"))
    )


def _join_on_shared_member(
    join_key: str, smaller: DataFrame, larger: DataFrame
) -> DataFrame:
    key_counts = smaller.groupBy(join_key).agg(count("*").alias("offers"))
    matches = fan_out_join(
        skew_join(larger, key_counts, [join_key]),
        skew_join(smaller, key_counts, [join_key]),
        join_key,
        "a",
        "offers",
    )
    return matches.select("a", "b")


def find_prefix_matches(
    sets: DataFrame, threshold: Fraction, miss_rate: float = 0.0
) -> DataFrame:
    """Return set pairs ``(a, b)`` at least once per shared prefix member, unless LSH misses the pair."""
    with_cutoffs = materialize(_with_prefix_cutoffs(sets, threshold))
    smaller = _select_prefix_members(with_cutoffs, "as_smaller", "a")
    larger = _select_prefix_members(with_cutoffs, "as_larger", "b")
    if not miss_rate:
        return _join_on_shared_member("member", smaller, larger)

    # For members with fewer rows than bands, a direct join is cheaper than replicating rows into every band.
    num_bands = _band_count(threshold, miss_rate)
    frequent_members = materialize(
        smaller.groupBy("member")
        .count()
        .filter(col("count") > num_bands)
        .select("member")
    )
    lsh_set_keys = skew_join(larger, frequent_members, ["member"], "left_semi").select(
        "b.key"
    )
    signatures = materialize(
        _minhash_bands(skew_join(sets, lsh_set_keys, ["key"], "left_semi"), num_bands)
    )

    def assign_lsh_buckets(df: DataFrame, side: str) -> DataFrame:
        df = skew_join(df, frequent_members, ["member"], "left_semi").withColumn(
            "key", col(f"{side}.key")
        )
        banded = skew_join(df, signatures, ["key"]).withColumn("band", explode("bands"))
        return banded.select(xxhash64("member", "band").alias("bucket"), side)

    direct_matches = _join_on_shared_member(
        "member", skew_join(smaller, frequent_members, ["member"], "left_anti"), larger
    )
    return direct_matches.unionByName(
        _join_on_shared_member(
            "bucket", assign_lsh_buckets(smaller, "a"), assign_lsh_buckets(larger, "b")
        )
    )


def find_candidate_pairs(
    sets: DataFrame, threshold: Fraction, miss_rate: float = 0.0
) -> DataFrame:
    """Return pairs of ``(key, member, size)`` sets that may meet ``threshold``, with the smaller set as ``a``.

    Any shared member not matched in the prefixes was skipped by one of the sets, which bounds their overlap.
    """
    a, b = col("a"), col("b")
    max_overlap = col("count") + greatest(a["skipped"], b["skipped"])
    return (
        find_prefix_matches(sets, threshold, miss_rate)
        .filter((a < b) & _meets_threshold(a["size"], b["size"], threshold))
        .groupBy("a", "b")
        .count()
        .filter(
            _meets_threshold(
                max_overlap, a["size"] + b["size"] - max_overlap, threshold
            )
        )
        .select(
            a["key"].alias("a"),
            b["key"].alias("b"),
            "a.size",
            (a["size"] + b["size"]).alias("sizes"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidates that meet ``threshold`` by looking up each member of the smaller set in the larger."""
    probe_members = fan_out_join(
        candidates, sets.withColumnRenamed("key", "a"), "a", "member", "size"
    )
    matched_members = probe_members.join(
        sets.withColumnRenamed("key", "b"), ["b", "member"], "left_semi"
    )
    intersection_size = col("shared")
    union_size = col("sizes") - col("shared")
    overlaps = matched_members.groupBy("a", "b", "sizes").agg(
        count("*").alias("shared")
    )
    return overlaps.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    ).select(
        "a",
        "b",
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )


def _expand_duplicate_sets(
    pairs: DataFrame, duplicate_groups: DataFrame, side: str
) -> DataFrame:
    """Expand the canonical set on one side of each pair to all sets identical to it."""
    key_mapping = duplicate_groups.select(col("original").alias(side), "key", "copies")
    pairs_with_counts = skew_join(
        pairs, key_mapping.filter(col(side) == col("key")).drop("key"), [side]
    )
    return (
        fan_out_join(pairs_with_counts, key_mapping, side, "key", "copies")
        .drop(side, "copies")
        .withColumnRenamed("key", side)
    )


def find_similar_sets(
    df: DataFrame,
    key_col: str,
    member_col: str,
    threshold: Fraction,
    min_size: int = 1,
    miss_rate: float = 0.0,
) -> DataFrame:
    """Return set pairs ``a < b`` whose Jaccard ``similarity`` meets ``threshold``, with their ``shared`` count.

    Rows of ``df`` must be distinct. Identical sets are deduplicated first, and neither duplicate sets nor a few
    members common to most sets trigger comparisons. All returned values are exact. A pair of non-identical sets
    may be missed with probability up to ``miss_rate``; by default there are no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity level must be above 0 and at most 1, got {threshold}"
        )
    if not 0 <= miss_rate < 1:
        raise ValueError(
            f"the miss rate must be at least 0 and below 1, got {miss_rate}"
        )
    df = df.select(col(key_col).alias("key"), col(member_col).alias("member"))
    fingerprints = fingerprint_sets(df, ["key"], "member").filter(
        col("size") >= min_size
    )
    duplicate_groups = materialize(
        with_totals(
            fingerprints, FINGERPRINT_COLUMNS, original=F.min("key"), copies=count("*")
        )
    )
    canonical_sets = duplicate_groups.filter(col("key") == col("original"))
    sets = materialize(skew_join(df, canonical_sets.select("key", "size"), ["key"]))

    identical_pairs = canonical_sets.filter(col("copies") > 1).selectExpr(
        "key a", "key b", "size shared", "1.0D similarity"
    )
    pairs = _verify_candidates(
        find_candidate_pairs(sets, threshold, miss_rate), sets, threshold
    ).unionByName(identical_pairs)
    pairs = _expand_duplicate_sets(
        _expand_duplicate_sets(pairs, duplicate_groups, "a"), duplicate_groups, "b"
    )
    unique_pairs = pairs.filter((col("similarity") < 1) | (col("a") < col("b")))
    return unique_pairs.select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        "shared",
        "similarity",
    )
