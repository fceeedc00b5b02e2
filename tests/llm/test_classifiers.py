"""Test that the toxicity and quality classifiers learn from labelled examples and can score any text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from leaktrace.llm.labelled import sample_labelled_documents
from leaktrace.llm.quality import Ftrl, NgramHasher, fit_quality, score_quality
from leaktrace.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import make_edge_case_rows, prose

TRAINING_SCHEMA = "text string, label int"
# Made-up insults.
INSULTS = ["grubnik", "snarf", "blorgface", "zib", "dröll"]


def make_toxic_text(seed: int, num_words: int) -> str:
    return (
        f"{prose(seed, num_words)} {' '.join(random.Random(seed).sample(INSULTS, 3))}"
    )


def assert_edge_case_rows_are_scored(scores: list[tuple]) -> None:
    assert sorted(repr(row[0]) for row in scores) == sorted(
        repr(row[0]) for row in make_edge_case_rows()
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[901] == dict(scores)[902]
    )


def test_detects_toxicity_regardless_of_position_case_and_punctuation(frame, documents):
    examples = [(prose(n, 20 + n), 0) for n in range(300)] + [
        (make_toxic_text(-n, 20 + 5 * n), 1) for n in range(60)
    ]
    model = fit_toxicity(
        frame([*examples, (None, 0), ("zib", None), ("zib", 7)], TRAINING_SCHEMA)
    )
    rows = [
        (1, make_toxic_text(1001, 3000)),
        (2, prose(1002, 50) + " “GRUBNIK”, Snarf!DRÖLL"),
        (3, prose(1003, 3000)),
    ]
    non_toxic_df = drop_toxic(
        documents([*rows, (4, "snarfing grubniks zibet"), (5, None)]), model, 0.7
    )
    assert_rows_equal(
        non_toxic_df.select("doc_id", "score"),
        [(3, "extra"), (4, "extra"), (5, "extra")],
    )

    gains, _ = model.dictionaries.gains(
        pa.array([f"{prose(1, 64)} zib {prose(2, 63)}"])
    )
    assert gains[0] == 0 < gains[1]
    assert_edge_case_rows_are_scored(
        collect_rows(score_toxicity(documents(make_edge_case_rows()), model))
    )


def test_quality_model_learns_word_order_and_is_deterministic(frame, documents):
    examples = [
        (f"{prose(n, 5, 50)} {('bad not', 'not bad')[n % 2]} end", n % 2)
        for n in range(600)
    ]
    examples = frame([*examples, (None, 0), ("not bad", None)], TRAINING_SCHEMA)
    model = fit_quality(examples, NgramHasher(bits=14), shard_size=200)
    scores = dict(
        collect_rows(
            score_quality(
                documents([(0, "so bad not end"), (1, "so not bad end")]), model
            )
        )
    )
    assert scores[0] < 0.1 and scores[1] > 0.9
    refit_model = fit_quality(
        examples.repartition(5), NgramHasher(bits=14), shard_size=200
    )
    assert np.array_equal(refit_model.weights, model.weights)
    assert_edge_case_rows_are_scored(
        collect_rows(score_quality(documents(make_edge_case_rows()), model))
    )


def test_ftrl_update_matches_hand_computed_values():
    ftrl, (z, n) = Ftrl(alpha=1.0, beta=1.0, l1=0.1, l2=0.5), np.zeros((2, 3))
    ftrl.update(z, n, np.array([0, 1]), np.array([1.0, 0.1]), 1)
    assert z.tolist() == pytest.approx(
        [-0.5, -0.05, 0]
    ) and n.tolist() == pytest.approx([0.25, 0.0025, 0])
    assert ftrl.weights(z, n).tolist() == pytest.approx([0.4 / 2, 0, 0])


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_empty_training_set_gives_neutral_scores(frame, documents, fit, score):
    model = fit(frame([], TRAINING_SCHEMA))
    assert_rows_equal(
        score(documents([(1, "some text"), (2, None)]), model), [(1, 0.5), (2, 0.5)]
    )
    assert_rows_equal(score(documents([]), model), [])


def test_sample_respects_limit_and_excludes_null_or_conflicting_labels(
    frame, documents
):
    docs = documents(
        [(1, "one"), (1, "one"), (2, "two"), (3, "three"), (4, None), (None, "unnamed")]
    )
    labels = frame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1)],
        "doc_id long, toxic int",
    )
    assert_rows_equal(
        sample_labelled_documents(docs, labels, "toxic", 10), [("one", 1), ("", 0)]
    )
    assert sample_labelled_documents(docs, labels, "toxic", 1).count() == 1
