"""Near-duplicate detection: connected components of documents linked by the Jaccard similarity of word shingles.

Null or blank texts have an empty shingle set and match nothing. Documents with identical sets are collapsed first,
so exact duplicates add no comparisons. All rows are counted, including duplicates. A component id is null only if
the component has no non-null id. Texts are compared without truncation, and empty input produces no rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)

from leaktrace.llm.documents import document_key, shuffles_freed_early, row_struct
from leaktrace.llm.shingles import describe_sets
from leaktrace.llm.token_groups import BlockSize, counted_links, spanning_links
from leaktrace.operators.graphs import with_connected_component
from leaktrace.operators.joins import skew_join, with_totals
from leaktrace.sources.workspace import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = Fraction(4, 5)


def _compute_components(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    count_links: bool,
    block: BlockSize,
) -> DataFrame:
    doc_sets = materialize(describe_sets(docs, width, threshold))
    by_fingerprint = doc_sets.filter(col("size") > 0).groupBy("fingerprint", "size")
    unique_sets = by_fingerprint.agg(
        F.min("doc_id").alias("least_id"),
        count("*").alias("copies"),
        F.max("tokens").alias("tokens"),
    )
    unique_sets = materialize(
        unique_sets.withColumn("set_id", monotonically_increasing_id())
    )

    candidates = unique_sets.filter(size("tokens") > 0).select(
        "set_id", "size", "copies", "tokens"
    )
    links = (counted_links if count_links else spanning_links)(
        candidates, threshold, block
    )
    components = materialize(
        with_connected_component(
            unique_sets.drop("tokens", "size"), "set_id", links, "component"
        )
    )
    labelled = with_totals(components, ["component"], component_id=F.min("least_id"))
    set_stats = labelled.join(
        links.groupBy(col("a").alias("set_id")).agg(F.sum("links").alias("links")),
        "set_id",
        "left",
    )
    return skew_join(
        doc_sets.drop("tokens"), set_stats, ["fingerprint"], "left"
    ).select(
        document_key(col("text_hash")),
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        "component",
    )


def _materialize_components(
    docs: DataFrame,
    width: int,
    similarity: Fraction | float,
    count_links: bool,
    block: BlockSize,
) -> DataFrame:
    threshold = Fraction(similarity).limit_denominator(10**6)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"shingles need a word and a similarity above 0 and up to 1, got {width} and {similarity}"
        )
    with shuffles_freed_early(docs.sparkSession):
        return materialize_with_cleanup(
            docs.sparkSession,
            lambda: _compute_components(docs, width, threshold, count_links, block),
        )


def find_jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: Fraction | float = SIMILARITY_THRESHOLD,
    count_links: bool = True,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` (the smallest id in its component) and ``n_links``.

    Counting links requires pairwise comparisons within each group of near duplicates, distributed across the
    cluster in tiles. Set ``count_links=False`` to omit ``n_links`` and compute the same components more cheaply.
    """
    components = _materialize_components(docs, width, similarity, count_links, block)
    return components.select(
        "document.doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: Fraction | float = SIMILARITY_THRESHOLD,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Rows are also deduplicated by id and text."""
    components = _materialize_components(docs, width, similarity, False, block)
    singleton_key = when(col("component").isNull(), col("document"))
    representatives = (
        components.groupBy("component", singleton_key)
        .agg(F.min("document").alias("document"))
        .select("document")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    unique_docs = (
        docs.select(document_key(), row_struct())
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
    )
    return unique_docs.join(representatives, "document", "left_semi").select("row.*")
