"""Test that the CLI parses options into job arguments and reports validation errors without a traceback."""

from __future__ import annotations

from decimal import Decimal

import pytest

from leaktrace import jobs
from leaktrace.cli import build_parser, build_job_kwargs, main
from leaktrace.days import RunDays
from leaktrace.settings import AppThresholds
from tests.compare import assert_rows_equal
from tests.feeds import make_series_row


def parse_job_arguments(command: str) -> dict:
    args = build_parser().parse_args(command.split())
    return build_job_kwargs(getattr(jobs, args.job), vars(args))


def test_parses_options_into_typed_arguments():
    assert parse_job_arguments(
        "app_case_alert in --out-dir out --days.business 20150102 --levels.growth 0.5"
    ) == {
        "out_dir": "out",
        "days": RunDays.of("20150102"),
        "levels": AppThresholds(growth=Decimal("0.5")),
        "internal_app": "900000001",
        "database": None,
    }
    kwargs = parse_job_arguments(
        "daily_risk_run in --business-day yesterday --out-dir today"
    )
    assert kwargs["business_day"].isdigit() and kwargs["out_dir"] == "today"
    assert parse_job_arguments("leak_app_ranker in --no-refit")["refit"] is False
    assert parse_job_arguments("prior_smoothing_fit in --strengths 1 2.5")[
        "strengths"
    ] == [1.0, 2.5]


def test_every_job_supports_help(capsys):
    parser = build_parser()
    for command in ([], *([name] for name in jobs.__all__)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
    assert "Rebuild the report of every monitored day" in capsys.readouterr().out


def test_result_is_saved(spark, feeds, out_dir):
    data_dir = feeds(
        source_day_series=[
            make_series_row("x", "3", "20150101"),
            make_series_row("x", "2", "20141231"),
        ]
    )
    main(
        [
            "source_growth_vs_baseline",
            data_dir,
            "--days.business",
            "20150101",
            "--save",
            out_dir,
        ]
    )
    assert_rows_equal(spark.read.parquet(out_dir), [("x", 3, 2, 1, "50%")])


def test_invalid_day_is_reported(empty, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["order_flow_report", empty, "--days.business", "20150229"])
    assert "'20150229' is not a calendar day" in capsys.readouterr().err
