"""Line-level deduplication, using a suffix array over line IDs to find and remove repeated runs of lines.

Documents are ordered by ID, nulls last. A *run* is a sequence of consecutive lines in one document; it is repeated
if it also starts at an earlier position in any document. Lines are compared by a 128-bit digest after trimming
leading and trailing ASCII whitespace. Blank lines neither belong to a run nor interrupt it.

Short lines can repeat by chance, so a repeated run of at least ``min_lines`` lines qualifies for removal only if it
has at least ``min_chars`` characters or all its lines are *frequent*. A line is frequent if its duplicates across the
corpus, excluding the first occurrence, total at least ``min_chars`` characters. By default a 30-character line is
frequent at three occurrences and ``else:`` at eleven; only the first is then kept. A rarer short line is removed
inside a duplicated passage and kept elsewhere.

Rows with the same ID and text are treated as one document: they are counted once and get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from leaktrace.functions import evaluate_once
from leaktrace.llm.arrays import (
    list_parent_indices,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from leaktrace.llm.documents import (
    WHITESPACE_CHARS,
    document_key,
    row_struct,
    sanitize_text,
)
from leaktrace.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from leaktrace.operators.joins import skew_join
from leaktrace.sources.workspace import materialize, materialize_with_cleanup

MIN_LINES = 1
MIN_CHARS = 50


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, indexed among all lines (``line``) and among non-blank lines (``place``)."""

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            line_counts = lines.value_lengths().to_numpy()
            trimmed = pc.ascii_trim_whitespace(lines.flatten())
            line_lengths = pc.utf8_length(trimmed).to_numpy()
            non_blank = np.flatnonzero(line_lengths)
            row_indices = list_parent_indices(lengths_to_offsets(line_counts))[
                non_blank
            ]
            digests = map(
                xxhash.xxh3_128_digest,
                trimmed.take(non_blank).cast(pa.binary()).to_pylist(),
            )
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_indices),
                    "place": concat_ranges(0, np.bincount(row_indices)),
                    "line": concat_ranges(0, line_counts)[non_blank].astype(np.int32),
                    "chars": line_lengths[non_blank].astype(np.int32),
                    "symbol": pa.array(digests, pa.binary()),
                }
            )

    keyed = docs.select(document_key(), sanitize_text())
    key_type = keyed.schema["document"].dataType.simpleString()
    return keyed.mapInArrow(
        split_lines,
        f"document {key_type}, place long, line int, chars int, symbol binary",
    )


def _find_recurring_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return lines that occur more than once, with increasing positions. Unique lines split them into sequences.

    For each row, all lines in ``[position, frequent_end)`` are frequent.
    """
    lines = materialize(_explode_lines(docs))
    duplicate_counts = lines.groupBy("symbol").agg(
        (count_distinct("document", "place") - 1).alias("later_copies")
    )
    recurring = skew_join(
        lines, duplicate_counts.filter(col("later_copies") > 0), ["symbol"]
    )
    sorted_lines = (
        recurring.distinct()
        .repartitionByRange("document")
        .sortWithinPartitions("document", "place")
    )
    sequence_window = Window.partitionBy("document", "shift")
    asc_window = sequence_window.orderBy("position")
    desc_window = sequence_window.orderBy(desc("position"))
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sequence_end = F.max("position").over(full_window) + 1
    rare_position = when(
        col("later_copies") * col("chars") < min_chars, col("position")
    )
    indexed_lines = sorted_lines.withColumn("position", monotonically_increasing_id())
    annotated_lines = indexed_lines.withColumn(
        "shift", col("position") - col("place")
    ).withColumns(
        {
            "start": F.min("position").over(full_window),
            "end": sequence_end,
            "chars_so_far": F.sum("chars").over(asc_window),
            "frequent_end": coalesce(
                F.min(rare_position).over(desc_window), sequence_end
            ),
        }
    )
    return annotated_lines.drop("shift", "later_copies")


def _find_maximal_runs(
    docs: DataFrame, min_lines: int, min_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the qualifying runs not contained in a longer qualifying run, and the lines their positions refer to."""
    lines = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_recurring_lines(docs, min_chars)
    )
    n_frequent_lines = col("frequent_end") - col("position")
    lengths = array_distinct(array("run", least("run", n_frequent_lines)))
    runs = lines.join(
        find_longest_previous_matches(build_suffix_array(lines)), "position"
    ).withColumn("n_lines", explode(lengths))
    runs = runs.filter(col("n_lines") >= max(min_lines, 1))
    runs = runs.withColumn("last", col("position") + col("n_lines") - 1)
    run_ends = lines.selectExpr(
        "position last", "line last_line", "chars_so_far chars_at_end"
    )
    n_chars = col("chars_at_end") - col("chars_so_far") + col("chars")
    candidate_runs = runs.join(run_ends, "last").withColumn("n_chars", n_chars)
    qualifying_runs = candidate_runs.filter(
        (col("n_chars") >= min_chars) | (col("n_lines") <= n_frequent_lines)
    )
    doc_window = Window.partitionBy("document").orderBy("position", desc("last"))
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_runs = qualifying_runs.withColumn(
        "is_new", col("last") > coalesce(prev_max_end, lit(-1))
    ).filter("is_new")
    return (
        maximal_runs.selectExpr(
            "document", "line first_line", "last_line", "n_lines", "n_chars", "source"
        ),
        lines,
    )


def find_repeated_line_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return each maximal qualifying repeated run, with its zero-based line range and the start of an earlier copy.

    Runs may overlap. Null texts, empty texts and empty input produce no runs.
    """
    runs, lines = _find_maximal_runs(docs, min_lines, min_chars)
    sources = lines.selectExpr(
        "position source", "document.doc_id source_doc_id", "line source_line"
    )
    return skew_join(runs, sources, ["source"]).select(
        "document.doc_id",
        "first_line",
        "last_line",
        "n_lines",
        "n_chars",
        "source_doc_id",
        "source_line",
    )


def _find_lines_to_delete(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    runs, _ = _find_maximal_runs(docs, min_lines, min_chars)
    prev_last_line = lag("last_line").over(
        Window.partitionBy("document").orderBy("first_line")
    )
    spans = runs.select(
        "document",
        sequence(greatest("first_line", prev_last_line + 1), "last_line").alias("span"),
    )
    return spans.groupBy("document").agg(flatten(collect_list("span")).alias("deleted"))


def _join_remaining_lines(lines: Column, deleted_indices: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), deleted_indices)
    return array_join(transform(remaining_indices, lambda index: lines[index]), "\n")


def _rewrite_documents(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    deletions = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_lines_to_delete(docs, min_lines, min_chars)
    )
    docs_with_deletions = skew_join(
        docs.select(document_key(), row_struct()), deletions, ["document"], "left"
    )
    original_text = col("row.text").cast("string")
    text = when(col("deleted").isNull(), original_text).otherwise(
        _join_remaining_lines(col("lines"), col("deleted"))
    )
    return docs_with_deletions.withColumn("lines", split(original_text, "\n")).select(
        "document.doc_id",
        text.alias("text"),
        when(original_text != "", size("lines"))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        zeroifnull(array_size("deleted")).cast("long").alias("n_deleted"),
        "row",
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return each row's ``text`` with repeated runs removed, along with its original ``n_lines`` and ``n_deleted``.

    Blank lines inside a removed run are also removed; all other lines are unchanged. Null text stays null, and
    text that consists only of repeated runs becomes empty. Empty input returns no rows.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), min_lines, min_chars).drop(
        "row"
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`dedup_lines`, dropping rows that become blank."""
    rewritten = _rewrite_documents(docs, min_lines, min_chars).withColumn(
        "text", evaluate_once(col("text"))
    )
    became_blank = (col("n_deleted") > 0) & ~col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    return (
        rewritten.filter(~became_blank)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )
