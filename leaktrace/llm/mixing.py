"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source gets a word budget and is repeated for as many full epochs as fit in it. To fill the remainder, its
documents are sorted by an exponential random key divided by their quality and selected until the budget is reached.

Null texts have zero words. A null source is treated as a separate source and sorts last. Sources with no words get
no budget. Null, NaN and non-positive quality scores are clamped to the minimum. Sampling keys depend only on the
seed, id and text, so results are deterministic and rows with the same id and text get the same number of copies.
Empty input produces an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from leaktrace.llm.documents import (
    WHITESPACE_CHARS,
    doc_id,
    text_hash,
    row_struct,
    sanitize_text,
)
from leaktrace.operators.joins import skew_join
from leaktrace.operators.ordering import with_running_sums
from leaktrace.sources.workspace import materialize, materialize_with_cleanup

MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mix.

    Attributes:
        weights: weights by source name (unlisted sources get 0), or a sequence cycled over the sorted sources.
        share: size of the mix as a multiple of the input's total word count.
        max_epochs: maximum number of passes over a source. Any shortfall is redistributed to the others by weight.
        seed: random seed for sampling.
    """

    weights: Mapping[str, float] | Sequence[float] = (1,)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mixture needs weights and a share of 0 or more, and at least one epoch"
            )


def letter_ratio() -> Column:
    """Return the default quality score: the fraction of characters that are letters or whitespace."""
    text = col("text").cast("string")
    return try_divide(
        length(regexp_replace(text, rf"[^\p{{L}}{WHITESPACE_CHARS}]+", "")),
        length(text),
    )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _sampling_key(quality: Column | None, seed: int) -> Column:
    quality = letter_ratio() if quality is None else quality.cast("double")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), doc_id(), text_hash()), 12) + 0.5
    ) / 2.0**52
    return (-log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))).alias(
        "key"
    )


def _measure_documents(
    docs: DataFrame, mixture: Mixture, quality: Column | None
) -> DataFrame:
    word_count = regexp_count(sanitize_text(), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    return materialize(
        docs.select(
            doc_id(),
            _source(),
            word_count.alias("size"),
            _sampling_key(quality, mixture.seed),
        )
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", zeroifnull(try_element_at(weight_map, col("source")))
        )
    numbered = with_running_sums(sources, [], [asc_nulls_last("source")], number=lit(1))
    index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), index)
    ).drop("number")


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the word budget by weight, capped at each source's capacity (water-filling).

    Sources are exhausted in order of capacity / weight. For each source, compute the remaining words per unit of
    weight assuming all earlier sources are exhausted. Iterative redistribution converges to the maximum of these.
    """
    capacity = col("source_size") * mixture.max_epochs
    weight = col("weight")
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(weight))
    ).first()
    order = [capacity / weight, col("source")]
    cumulative = with_running_sums(
        sources.filter(weight > 0), [], order, supplied=capacity, weighed=weight
    )
    remaining_words = mixture.share * total_words - (col("supplied") - capacity)
    remaining_weight = greatest(total_weight - (col("weighed") - weight), weight)
    (words_per_weight,) = cumulative.agg(
        zeroifnull(F.max(remaining_words / remaining_weight))
    ).first()
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * words_per_weight)
    )


def _compute_quotas(doc_stats: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target, its full ``epochs`` and ``last_key``, the cutoff for the partial epoch."""

    def build() -> DataFrame:
        sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = _with_targets(
            materialize(_with_weights(sizes, mixture.weights)), mixture
        )
        targets = targets.withColumn(
            "epochs", zeroifnull(floor(try_divide("target", "source_size")))
        )
        key_sizes = doc_stats.groupBy("source", "key").agg(F.sum("size").alias("size"))
        key_sizes = with_running_sums(
            key_sizes, ["source"], [col("key")], reached=col("size")
        )
        reduces_error = col("reached") - col("size") / 2 < col("target") - col(
            "epochs"
        ) * col("source_size")
        sampled = skew_join(key_sizes, targets, ["source"]).filter(reduces_error)
        return skew_join(
            targets,
            sampled.groupBy("source").agg(F.max("key").alias("last_key")),
            ["source"],
            "left",
        )

    return materialize_with_cleanup(doc_stats.sparkSession, build)


def _with_copies(keyed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
    return skew_join(keyed_docs, quotas, ["source"]).withColumn(
        "copies", (col("epochs") + extra_copy).cast("int")
    )


def build_mix_plan(
    docs: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Return each row's ``size`` in words, its source's size and ``target``, and the ``copies`` and words ``taken``.

    Documents are never split, so a source can miss its target by up to half a document.
    """
    doc_stats = _measure_documents(docs, mixture, quality)
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = _with_copies(doc_stats, _compute_quotas(doc_stats, mixture))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as :func:`build_mix_plan` specifies."""
    quotas = _compute_quotas(_measure_documents(docs, mixture, quality), mixture)
    plan = _with_copies(
        docs.select(row_struct(), _source(), _sampling_key(quality, mixture.seed)),
        quotas,
    )
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")
