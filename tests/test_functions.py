"""Unit tests for rounding, parsing and date functions. All malformed inputs are synthetic."""

from __future__ import annotations

import random
import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from leaktrace.days import RunDays, resolve_relative_day, parse_day, expand_days
from leaktrace.functions.binomial import binomial_tail
from leaktrace.functions.percents import parse_percent
from leaktrace.functions.ratios import (
    format_growth,
    format_new_owner_percent,
    rounded_ratio,
)
from leaktrace.functions.text import drop_last_character, is_ipv4, parse_count
from leaktrace.functions.times import (
    format_day,
    seconds_between,
    parse_timestamp_strict,
)
from tests.feeds import make_timestamp


@pytest.fixture
def check(frame):
    """Return a helper that checks an expression against ``cases``, a map of input value or tuple to expected result."""

    def assert_cases(expression, schema: str, cases: dict) -> None:
        df = frame([key if isinstance(key, tuple) else (key,) for key in cases], schema)
        assert (
            dict(
                zip(
                    cases,
                    (value for (value,) in df.select(expression).collect()),
                    strict=True,
                )
            )
            == cases
        )

    return assert_cases


@pytest.mark.parametrize("places", [2, 3, 5])
def test_rounded_ratio_matches_decimal_half_up(check, places):
    rng = random.Random(places)
    quantum = Decimal(1).scaleb(-places)
    pairs = [
        (
            rng.randrange(-(10**6), 10**6),
            rng.choice([2 * 10**places, -8, 3, 10**12 + 1]),
        )
        for _ in range(2000)
    ]
    cases = {
        (a, b): (Decimal(a) / b).quantize(quantum, ROUND_HALF_UP) for a, b in pairs
    }
    check(
        rounded_ratio("a", "b", places),
        "a long, b long",
        {**cases, (1, 0): None, (None, 1): None},
    )


def test_format_growth(check):
    cases = {
        (107, 100): "7%",
        (157, 100): "57%",
        (199, 200): "-1%",
        (201, 200): "1%",
        (999, 1000): "0%",
    }
    cases |= {
        (5, 0): "+∞",
        (None, 0): "+∞",
        (None, 5): None,
        (2**63 - 1, 1): f"{(2**63 - 2) * 100}%",
    }
    check(format_growth("n", "baseline"), "n long, baseline long", cases)


def test_format_new_owner_percent(check):
    cases = {
        (1, 8): "13%",
        (0, 8): "0%",
        (3, 0): "MISS_OWNER_INFO",
        (None, None): "MISS_OWNER_INFO",
        (3, None): None,
    }
    check(
        format_new_owner_percent("gained", "owners"), "gained long, owners long", cases
    )


def test_parse_percent(check):
    cases = {
        "23.5%": (2, "23", "5"),
        " 3.50 %x": (1, "3", "5"),
        "007": (1, "7", ""),
        "0.0": (0, "", ""),
    }
    cases["1" * 50 + "." + "9" * 50] = (50, "1" * 50, "9" * 50)
    invalid_inputs = [
        None,
        "",
        "%",
        "N/A",
        "3,5%",
        "3.5％",
        "-3%",
        "+3%",
        ".5%",
        "5.%",
        "2e1%",
        "\t3%",
        "3\n",
        "３%",
    ]
    check(parse_percent("text"), "text string", cases | dict.fromkeys(invalid_inputs))


def test_parse_count(check):
    invalid_inputs = [None, "", "-", "-3", "+3", "1.0", "1 2", "7\n", "９", "9" * 20]
    check(
        parse_count("text"),
        "text string",
        {" 12 ": 12, "0012": 12, "0": 0} | dict.fromkeys(invalid_inputs),
    )


def test_drop_last_character_removes_whole_code_point(check):
    cases = {
        "甲乙市": "甲乙",
        "甲\U00020000": "甲",
        "x ": "x",
        "x": "",
        "": "",
        None: None,
    }
    check(drop_last_character("text"), "text string", cases)


def test_is_ipv4(check):
    invalid_inputs = [
        "1.2.3.256",
        "1.2.3.04",
        "1.2.3",
        "1.2.3.4.5",
        " 1.2.3.4",
        "1.2.3.4\n",
        "::1",
        "",
    ]
    check(
        is_ipv4("text"),
        "text string",
        {"0.0.0.0": True, "255.249.199.10": True}
        | dict.fromkeys(invalid_inputs, False),
    )


def test_parse_timestamp_strict(check):
    invalid_inputs = [
        "2015-02-29 10:00:00",
        "2014-12-29 24:00:00",
        "2014-12-29 1:00:00",
        "2014-12-29T10:00:00",
        "2014-12-29",
    ]
    cases = {"2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)} | dict.fromkeys(
        invalid_inputs
    )
    check(parse_timestamp_strict("text"), "text string", cases)


def test_time_functions_ignore_session_timezone_dst(check):
    dst_gap_ts = make_timestamp("20141019", "00:30:00")
    check(format_day("moment"), "moment timestamp_ntz", {dst_gap_ts: "20141019"})
    durations = {
        (make_timestamp("20141018"), make_timestamp("20141019")): 86_400,
        (make_timestamp("20141018", "23:30:00"), dst_gap_ts): 3600,
    }
    check(seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", durations)


@pytest.mark.parametrize(
    "day",
    ["20150229", "2014-10-27", "2014102", "20141027\n", "../other", 20141027, None],
)
def test_parse_day_rejects_invalid_input(day):
    with pytest.raises(ValueError, match="day"):
        parse_day(day)


def test_run_days_handle_leap_days_and_year_boundaries():
    assert RunDays.of("20160301") == RunDays(
        "20160301", "20160228", "20160229", "20160229", "20160229", "20160223"
    )
    assert RunDays.of("20150103", base="20141231").after_base == "20150101"
    assert expand_days(["20141231", "20150101"], 0, 1) == [
        "20141231",
        "20150101",
        "20150102",
    ]


def test_relative_days_resolve_against_run_date():
    resolved = [
        resolve_relative_day(text, date(2016, 3, 1))
        for text in ("today", "yesterday", "20141027")
    ]
    assert resolved == ["20160301", "20160229", "20141027"]


def test_binomial_tail_matches_exact_arithmetic(frame):
    cases = [
        (k, n)
        for n in (1, 7, 21, 60, 900)
        for k in {0, 1, n // 20, n // 10, n // 10 + 1, n // 3, min(n, 250)}
    ]
    tails_df = frame(cases, "k long, n long").select(
        "*", binomial_tail(col("k"), col("n"), lit(0.1))
    )
    for k, n, tail in tails_df.collect():
        assert math.isclose(
            tail,
            sum(math.comb(n, j) * 9 ** (n - j) for j in range(k, n + 1)) / 10**n,
            rel_tol=1e-11,
        )
