"""Resumable entry point that builds all daily tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from leaktrace.days import RunDays, parse_day
from leaktrace.plans.apps.alert import alert_table, app_case_alert
from leaktrace.plans.blame.daily import (
    posterior_table,
    prior_table,
    score_with_stored_priors,
    seller_app_prior,
)
from leaktrace.plans.flow.report import order_flow_report, report_table
from leaktrace.plans.location.export import device_city_export, export_table
from leaktrace.session import run_concurrently
from leaktrace.settings import (
    APP_THRESHOLDS,
    FLOW_THRESHOLDS,
    INTERNAL_APP,
    LOCATION_DAY,
    LOCATION_PRODUCT,
    RUN_DAYS,
    WEB_CHANNEL,
    AppThresholds,
    Channel,
    FlowThresholds,
)
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.schemas import DAILY_FEEDS
from leaktrace.sources.workspace import resolve_output_dir

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _PipelineStep:
    """A job, its output table and day partition, and the completion marker for its settings."""

    name: str
    store: Callable[[], object]
    table: DayTable
    day: str
    note: str

    def is_finished(self) -> bool:
        return self.table.record(self.day).read_note() == self.note

    def reopen(self) -> None:
        if (record := self.table.record(self.day)).exists():
            record.write_note("")

    def run(self) -> None:
        self.store()
        self.table.record(self.day).write_note(self.note)
        logger.info("stored %s for %s in %s", self.name, self.day, self.table.path)

    def summary(self) -> DataFrame:
        label_cols = [lit(self.name).alias("job"), lit(self.day).alias("ds")]
        return self.table.read_day(self.day).agg(
            *label_cols, count("*").alias("row_count")
        )


def _run_pipeline(chain: Sequence[_PipelineStep], redo: bool) -> None:
    """Resume a pipeline from its first unfinished step. Each step reads the output of its upstream steps."""
    pending = list(chain if redo else dropwhile(_PipelineStep.is_finished, chain))
    for step in chain[: len(chain) - len(pending)]:
        logger.info("skipping %s, which has finished for %s", step.name, step.day)
        step.table.publish()
    for step in reversed(pending):
        step.reopen()
    for step in pending:
        step.run()


def daily_risk_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    business_day: str = RUN_DAYS.business,
    location_day: str = LOCATION_DAY,
    product: str = LOCATION_PRODUCT,
    app_levels: AppThresholds = APP_THRESHOLDS,
    internal_app: str = INTERNAL_APP,
    flow_levels: FlowThresholds = FLOW_THRESHOLDS,
    channel: Channel = WEB_CHANNEL,
    redo: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Run all daily jobs and return the row count of each job's output partition.

    Dates and input schemas are validated before anything is written. A restart runs only the jobs that have
    not completed with the same settings; ``redo`` forces a full rerun, e.g. after a feed is corrected. If
    ``database`` is set, the outputs are also published as tables in that catalog database.
    """
    days = RunDays.of(business_day)
    parse_day(location_day)
    run_concurrently(
        spark, [partial(read_feed, spark, data_dir, feed) for feed in DAILY_FEEDS]
    )
    out_dir = resolve_output_dir(spark, out_dir)

    def make_step(
        name: str,
        job: Callable,
        table_fn: Callable,
        day: str = business_day,
        **settings: object,
    ) -> _PipelineStep:
        run_job = partial(job, spark, data_dir, out_dir, database=database, **settings)
        completion_marker = f"finished from {data_dir} with {settings}"
        return _PipelineStep(
            name,
            run_job,
            table_fn(spark, out_dir).in_database(database),
            day,
            completion_marker,
        )

    export_settings = {"location_day": location_day, "product": product}
    alert_settings = {"days": days, "levels": app_levels, "internal_app": internal_app}
    chains = [
        [
            make_step(
                "device_city_export",
                device_city_export,
                export_table,
                location_day,
                **export_settings,
            )
        ],
        [make_step("app_case_alert", app_case_alert, alert_table, **alert_settings)],
        [
            make_step("seller_app_prior", seller_app_prior, prior_table, days=days),
            make_step(
                "seller_app_posterior",
                score_with_stored_priors,
                posterior_table,
                days=days,
            ),
        ],
        [
            make_step(
                "order_flow_report",
                order_flow_report,
                report_table,
                days=days,
                levels=flow_levels,
                channel=channel,
            )
        ],
    ]
    run_concurrently(spark, [partial(_run_pipeline, chain, redo) for chain in chains])
    return reduce(
        DataFrame.unionByName, (step.summary() for chain in chains for step in chain)
    )
