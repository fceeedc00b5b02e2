"""Distributed greedy set cover for many groups at once, including groups too large for a single task."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from leaktrace.operators.joins import skew_join
from leaktrace.operators.ordering import top_label
from leaktrace.operators.sets import dedup_sets
from leaktrace.sources.workspace import materialize, materialize_with_count

# A group is solved in a single task only once its row count is known to be within this limit.
ROWS_PER_TASK = 50_000

_OPTION_KEYS = ["group", "option"]
_ITEM_KEYS = ["group", "item"]


def _cover_small_groups(
    candidates: DataFrame, row_count: int, task_rows: int
) -> DataFrame:
    """Run sequential greedy set cover on hash buckets of whole groups, with about ``task_rows`` rows per bucket."""
    schema = candidates.select(*_OPTION_KEYS, col("copies").alias("gain")).schema

    # Nested so that it is pickled by value and executors do not need this package installed.
    def cover_bucket(bucket_pdf: pd.DataFrame) -> pd.DataFrame:
        items_by_option = defaultdict(dict)
        for group, option, item, copies in bucket_pdf.itertuples(
            index=False, name=None
        ):
            items_by_option[group, option][group, item] = copies
        # Gains never increase, so recompute an option's gain only when it reaches the top of the heap.
        heap = sorted(
            (-sum(items.values()), option) for option, items in items_by_option.items()
        )
        covered, selected = set(), []
        while heap:
            neg_cached_gain, option = heapq.heappop(heap)
            gain = sum(
                copies
                for item, copies in items_by_option[option].items()
                if item not in covered
            )
            if gain == -neg_cached_gain:
                selected.append((*option, gain))
                covered.update(items_by_option[option])
            elif gain:
                heapq.heappush(heap, (-gain, option))
        return pd.DataFrame(selected, columns=schema.names)

    num_buckets = max(
        math.ceil(row_count / task_rows),
        candidates.sparkSession.sparkContext.defaultParallelism,
    )
    return candidates.groupBy(pmod(xxhash64("group"), lit(num_buckets))).applyInPandas(
        cover_bucket, schema
    )


def _find_dominant_options(candidates: DataFrame) -> DataFrame:
    """Return the options that outrank every option with which they share an uncovered item.

    No earlier greedy selection can reduce their gain, so they can all be selected at once.
    """
    gains = candidates.groupBy(*_OPTION_KEYS).agg(F.sum("copies").alias("gain"))
    return (
        skew_join(candidates, gains, _OPTION_KEYS)
        .groupBy(*_ITEM_KEYS, "copies")
        .agg(top_label("option", "gain").alias("option"), F.max("gain").alias("gain"))
        .groupBy(*_OPTION_KEYS, "gain")
        .agg(F.sum("copies").alias("won"))
        .where(col("won") == col("gain"))
        .drop("won")
    )


def greedy_set_cover(
    df: DataFrame,
    group_col: str,
    option_col: str,
    item_col: str,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the options selected by greedy set cover per group, each with its ``gain`` in newly covered items.

    Rows of ``df`` must be distinct. Options are selected by highest gain, with ties broken by smallest option,
    so sorting the result that way gives the selection order. Groups with more than ``task_rows`` rows are first
    reduced to that size using joins and aggregations, which does not change the result.
    """
    renamed_df = df.select(group_col, option_col, item_col).toDF(*_OPTION_KEYS, "item")
    candidates, row_count = materialize_with_count(
        dedup_sets(renamed_df, "item", "option", ["group"]).drop("size")
    )
    selections = []
    while row_count > task_rows:
        large_groups, num_large = materialize_with_count(
            candidates.groupBy("group").count().where(col("count") > task_rows)
        )
        if not num_large:
            break
        selections.append(
            _cover_small_groups(
                skew_join(candidates, large_groups, ["group"], "left_anti"),
                row_count,
                task_rows,
            )
        )
        candidates = skew_join(candidates, large_groups, ["group"], "left_semi")
        selections.append(materialize(_find_dominant_options(candidates)))
        covered_items = skew_join(
            candidates, selections[-1], _OPTION_KEYS, "left_semi"
        ).select(*_ITEM_KEYS)
        candidates, row_count = materialize_with_count(
            skew_join(candidates, covered_items, _ITEM_KEYS, "left_anti")
        )
    selections.append(_cover_small_groups(candidates, row_count, task_rows))
    return reduce(DataFrame.unionByName, selections).toDF(group_col, option_col, "gain")
