"""Toxicity by compression distance.

One zstandard dictionary is trained on toxic text and another on ordinary text. Every window of a document is
compressed with both, and its *gain* is how many bytes shorter the toxic dictionary makes it. Gains beyond
thresholds calibrated on ordinary windows add up to the document's score.

Abuse is a few words in a long text, and would drown in the chance matches that any dictionary offers. Two things
prevent that. Text is compressed as eight-byte word codes, so that only whole words match. And each dictionary is
trained to hold what sets its class apart from the other, not what is merely frequent in both.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    get,
    inline,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from leaktrace.llm.arrays import (
    from_list_array,
    list_parent_indices,
    concat_ranges,
    run_offsets,
    slice_batches,
    to_list_array,
)
from leaktrace.llm.documents import doc_id, sanitize_text
from leaktrace.llm.labelled import sigmoid, filter_valid_examples
from leaktrace.llm.words import build_byte_classes, sort_and_dedup_lists, hash_words
from leaktrace.sources.workspace import materialize, scratch_space

_WORD_BYTE_CLASSES = build_byte_classes(string.whitespace + string.punctuation)
_NON_ASCII_PUNCTUATION_REGEX = r"[^\x00-\x7F\pL\pN\pM]"
# zstandard stores a window as it is unless compressing saves some bytes, and looks for no match in its last ones.
# Padding on both sides makes every saved byte show.
_PADDING = bytes(32)
_CLASSES = ("ordinary", "toxic")
# Calibration sees each example through dictionaries trained on the other folds.
_NUM_FOLDS = 5
# The thresholds are the gains that these parts of all ordinary windows do not exceed.
_QUANTILES = (0.5, 0.99, 0.999)


@dataclass(frozen=True)
class TrainingConfig:
    """How dictionaries are trained.

    Attributes:
        window: words that are compressed together.
        max_words: the size of each dictionary.
        min_lift: how many times more common a word must be in its class than in the other.
        min_evidence: the least G statistic of that difference.
        max_calibration: how many examples at most are fetched, as their windows' gains, to calibrate on.
    """

    window: int = 64
    max_words: int = 8192
    min_lift: float = 20.0
    min_evidence: float = 12.0
    max_calibration: int = 50_000


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes
    window: int

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The gain of every window, and the offsets of each text's windows."""
        codes, offsets = encode_words(texts)
        counts = -(-np.diff(offsets) // self.window)
        starts = np.repeat(offsets[:-1], counts) + self.window * concat_ranges(
            0, counts
        )
        ends = np.minimum(starts + self.window, np.repeat(offsets[1:], counts))
        data = codes.tobytes()
        windows = (
            _PADDING + data[8 * start : 8 * end] + _PADDING
            for start, end in np.c_[starts, ends].tolist()
        )
        ordinary = _build_compressor(self.ordinary).compress
        toxic = _build_compressor(self.toxic).compress
        gains = np.fromiter(
            (len(ordinary(window)) - len(toxic(window)) for window in windows),
            np.int32,
            len(starts),
        )
        return gains, np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    thresholds: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            (
                _build_features(*self.dictionaries.gains(texts), self.thresholds)
                * self.weights
            ).sum(axis=1)
        )


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A code for every word, whatever its case and the punctuation around it, and each text's offsets."""
    codes, offsets = hash_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_REGEX, " "
        ),
        _WORD_BYTE_CLASSES,
    )
    return codes.view(np.int64), offsets


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The faster strategies skip ahead after misses, and would overlook a lone word.
    search = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=search)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=search)


def _build_features(
    gains: np.ndarray, offsets: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Per text, the logarithms of its gains beyond each threshold and of its number of windows, and a constant."""
    owners = list_parent_indices(offsets)
    windows = np.diff(offsets)
    beyond = [
        np.bincount(owners, np.maximum(gains - level, 0), len(windows))
        for level in thresholds
    ]
    return np.column_stack(
        [*np.log1p(beyond), np.log(np.maximum(windows, 1)), np.ones(len(windows))]
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Per word, the examples that hold it, as ``counts[2 * fold + label]``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            codes, offsets = sort_and_dedup_lists(*encode_words(batch["text"]))
            cells = np.repeat(
                2 * batch["fold"].to_numpy() + batch["label"].to_numpy(),
                np.diff(offsets),
            )
            order = np.argsort(codes)
            runs = run_offsets(codes[order])
            counts = np.zeros((2 * _NUM_FOLDS, len(runs) - 1), np.int32)
            np.add.at(counts, (cells[order], list_parent_indices(runs)), 1)
            yield pa.record_batch([codes[order[runs[:-1]]], *counts], ["code", *names])

    names = [f"cell_{cell}" for cell in range(2 * _NUM_FOLDS)]
    counted = examples.mapInArrow(
        count, ", ".join(["code long", *(f"{name} int" for name in names)])
    )
    return counted.groupBy("code").agg(array(*map(F.sum, names)).alias("counts"))


def _train_dictionaries(
    counts: DataFrame, training: TrainingConfig
) -> list[CompressionDictionaries]:
    """Fill each dictionary with the words that most surely belong to its class.

    That is done without each fold in turn, and last with all of them.
    """
    left_out, ordinary, toxic = map(col, ("left_out", *_CLASSES))
    in_all_folds = [
        sum(col("counts")[2 * fold + label] for fold in range(_NUM_FOLDS))
        for label in (0, 1)
    ]
    totals = counts.withColumns(dict(zip(_CLASSES, in_all_folds, strict=True)))
    rest = [
        col(name) - zeroifnull(get("counts", 2 * left_out + label))
        for label, name in enumerate(_CLASSES)
    ]
    views = totals.withColumn("left_out", explode(sequence(lit(0), lit(_NUM_FOLDS))))
    # Behind a generator, the counts are computed once and not in every term of the filter below.
    views = views.select(
        "code", "left_out", inline(array(struct(*rest))).alias(*_CLASSES)
    )
    usual_odds = (
        views.groupBy("left_out")
        .agg((F.sum(toxic) + 1) / (F.sum(ordinary) + 1))
        .collect()
    )
    odds = get(
        lit([odds for _, odds in sorted(usual_odds)]).cast("array<double>"), left_out
    )

    def surprise(held: Column, part: Column) -> Column:
        return when(
            held > 0, held * log(held / (ordinary + toxic) * (1 + odds) / part)
        ).otherwise(0)

    lift = training.min_lift
    label = when(toxic >= lift * odds * ordinary, 1).when(
        odds * ordinary >= lift * toxic, 0
    )
    rank = row_number().over(
        Window.partitionBy("left_out", "label").orderBy(desc("evidence"), "code")
    )
    chosen = (
        views.withColumns(
            {
                "label": label,
                "evidence": 2 * (surprise(ordinary, lit(1)) + surprise(toxic, odds)),
            }
        )
        .filter(col("label").isNotNull() & (col("evidence") >= training.min_evidence))
        .select(rank.alias("rank"), "left_out", "label", "code")
        .filter(col("rank") <= training.max_words)
    )
    # The end of a dictionary is cheapest to refer to, so the surest words go there. Its last bytes are not indexed.
    codes = [([], []) for _ in range(_NUM_FOLDS + 1)]
    for word in sorted(chosen.collect(), reverse=True):
        codes[word.left_out][word.label].append(word.code)
    return [
        CompressionDictionaries(
            *(np.array([-1, *own, -1]).tobytes() for own in both), training.window
        )
        for both in codes
    ]


def _compute_out_of_fold_gains(
    examples: DataFrame, without_fold: Sequence[CompressionDictionaries], most: int
) -> pa.Table:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for fold in pc.unique(batch["fold"]).to_pylist():
                own = batch.filter(pc.equal(batch["fold"], fold))
                gains = to_list_array(*without_fold[fold].gains(own["text"]))
                yield pa.record_batch(
                    {"turn": own["turn"], "label": own["label"], "gains": gains}
                )

    measured = examples.mapInArrow(measure, "turn long, label int, gains array<int>")
    return measured.orderBy("turn", "label").limit(most).toArrow()


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 30
) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    weights = np.zeros(evidence.shape[1])
    for _ in range(steps):
        predicted = sigmoid(evidence @ weights)
        curvature = (
            evidence.T * (predicted * (1 - predicted))
        ) @ evidence + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            curvature, evidence.T @ (predicted - labels) + penalty * weights
        )
    return weights


def fit_toxicity(
    examples: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Learn from ``(text, label)`` rows, 1 being toxic. Without any, every text scores 0.5."""
    with scratch_space(examples.sparkSession):
        # Copies of one text are no further evidence for its words.
        examples = (
            filter_valid_examples(examples)
            .distinct()
            .withColumn("turn", xxhash64("text"))
        )
        examples = materialize(
            examples.withColumn("fold", pmod("turn", lit(_NUM_FOLDS)))
        )
        *without_fold, dictionaries = _train_dictionaries(
            materialize(_count_document_frequencies(examples)), training
        )
        held_back = _compute_out_of_fold_gains(
            examples, without_fold, training.max_calibration
        )
    labels = held_back["label"].to_numpy()
    gains, offsets = from_list_array(held_back["gains"].combine_chunks())
    ordinary = gains[np.repeat(labels == 0, np.diff(offsets))]
    thresholds = np.quantile(np.append(ordinary, 0), _QUANTILES)
    return ToxicityModel(
        dictionaries,
        thresholds,
        _fit_logistic_regression(_build_features(gains, offsets, thresholds), labels),
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """The probability that a row's whole ``text`` is toxic. Null and empty texts score as one harmless window."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in slices)])
        )

    return score(sanitize_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row, its ``doc_id`` and its :func:`toxicity` as ``score``.

    Rows are scored one by one without a shuffle, so null and repeated ids pass through and an empty table gives
    no rows.
    """
    return docs.select(doc_id(), toxicity_score(model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, level: float) -> DataFrame:
    """The rows, unchanged, whose :func:`toxicity` stays below ``level``."""
    return docs.filter(toxicity_score(model) < level)
