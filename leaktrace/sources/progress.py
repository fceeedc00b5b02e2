"""Checkpoints that track which partitions an incremental job has processed, and with which settings."""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, input_file_name, xxhash64

from leaktrace.days import parse_day
from leaktrace.sources.feeds import days_between
from leaktrace.sources.files import SharedPath
from leaktrace.sources.workspace import scratch_space

logger = logging.getLogger(__name__)


def require_same_settings(
    spark: SparkSession, state_dir: str, settings: Mapping[str, object]
) -> None:
    """Record ``settings`` in ``state_dir`` on first use; raise ``ValueError`` if they differ from the stored ones."""
    marker = SharedPath(spark, f"{state_dir}/_settings")
    requested = repr(dict(settings))
    if not (stored := marker.read_note()):
        marker.write_note(requested)
    elif stored != requested:
        raise ValueError(
            f"{state_dir} was built with the settings {stored}; use another folder for {requested}"
        )


def get_partition_fingerprints(
    feed: DataFrame, day_column: str, last_day: str | None
) -> dict[str, str]:
    """Map each day up to ``last_day`` to a fingerprint that changes when that day's files change.

    A day-partitioned feed needs only a file listing. For any other feed, the day column is scanned.
    """
    day_filter = days_between(day_column, None, last_day)
    files_by_partition = defaultdict(list)
    for file in feed.inputFiles():
        partition = re.match(rf"(.*/{day_column}=([0-9]{{8}}))/", unquote(file))
        files_by_partition[partition and partition.groups()].append(file)
    if files_by_partition and None not in files_by_partition:
        return {
            day: hashlib.sha256(
                repr(
                    (sorted(files), SharedPath(feed.sparkSession, path).size())
                ).encode()
            ).hexdigest()
            for (path, day), files in files_by_partition.items()
            if last_day is None or day <= last_day
        }
    files = (
        feed.filter(day_filter)
        .select(day_column, input_file_name().alias("file"))
        .groupBy(day_column, "file")
        .count()
    )
    fingerprints = files.groupBy(day_column).agg(
        F.hex(bit_xor(xxhash64("file", "count")))
    )
    return {
        day: fingerprint
        for day, fingerprint in fingerprints.collect()
        if day is not None
    }


def merge_changed_partitions(
    feed: DataFrame,
    day_column: str,
    merge: Callable[[DataFrame], object],
    state_dir: str,
    settings: Mapping[str, object],
    initial_load_cutoff: str,
    last_day: str | None,
) -> None:
    """Call ``merge`` on the days of ``feed`` that are new or have changed since they were last merged.

    Days up to ``initial_load_cutoff`` form one batch; later days are merged one at a time. A day is always passed
    in full, including on retry, so ``merge`` must ignore rows it has seen. Progress is checkpointed in ``state_dir``.
    """
    parse_day(initial_load_cutoff)
    spark = feed.sparkSession
    fingerprints = get_partition_fingerprints(feed, day_column, last_day)
    require_same_settings(spark, state_dir, settings)
    checkpoint = SharedPath(spark, f"{state_dir}/_merged_days")
    merged = json.loads(checkpoint.read_note() or "{}")
    if last_day and max(merged, default=last_day) > last_day:
        raise ValueError(
            f"{state_dir} already holds the days up to {max(merged)} and cannot go back to {last_day}"
        )

    changed_days = sorted(
        day
        for day, fingerprint in fingerprints.items()
        if merged.get(day) != fingerprint
    )
    initial_load_days = [day for day in changed_days if day <= initial_load_cutoff]
    for days in filter(
        None,
        [initial_load_days, *([day] for day in changed_days[len(initial_load_days) :])],
    ):
        with scratch_space(spark):
            merge(feed.filter(col(day_column).isin(days)))
        merged.update((day, fingerprints[day]) for day in days)
        checkpoint.write_note(json.dumps(merged))
        logger.info("merged the days %s into %s", ", ".join(days), state_dir)
