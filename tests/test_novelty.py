"""Test ``daily_presence`` against an in-memory lookup of (key, day) pairs."""

from __future__ import annotations

import random
from datetime import date, timedelta

from leaktrace.operators.novelty import daily_presence
from tests.compare import assert_rows_equal


def test_daily_presence_across_span_year_and_epoch_boundaries(frame):
    rng, one_day = random.Random(1), timedelta(1)
    days = [
        start + n * one_day
        for start in (date(1969, 11, 1), date(2015, 12, 1))
        for n in range(120)
    ]
    presence_rates = {1: 1.0, 2: 0.5, 3: 0.1, None: 0.5}
    seen = {
        (key, day)
        for key, rate in presence_rates.items()
        for day in days
        if rng.random() < rate
    }
    expected = []
    for key, day in seen | {(key, day + one_day) for key, day in seen}:
        is_present = (key, day) in seen
        was_present = (key, day - one_day) in seen
        expected.append(
            (
                key,
                day,
                is_present,
                was_present,
                is_present and (key is None or not was_present),
            )
        )
    rows = [(key, f"{day:%Y%m%d}") for key, day in seen] * 2
    rows += [
        (1, invalid_day)
        for invalid_day in (
            None,
            "",
            "today",
            "20150229",
            "20151301",
            "20150001",
            "20150100",
            "-2015011",
        )
    ]
    assert_rows_equal(
        daily_presence(frame(rows, "key int, ds string"), ["key"], "ds"), expected
    )
