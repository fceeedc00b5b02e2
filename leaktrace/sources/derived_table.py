"""An incrementally maintained, day-partitioned table that handles late and out-of-order data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaktrace.days import expand_days
from leaktrace.operators.baselines import expand_key_days
from leaktrace.operators.joins import skew_join
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.files import SharedPath
from leaktrace.sources.workspace import cached, materialize, scratch_space


def _rewrite_marker(table: DayTable) -> SharedPath:
    return SharedPath(table.spark, f"{table.path}/_days_being_rewritten")


def list_incomplete_partitions(table: DayTable) -> list[str]:
    """List the days whose last rewrite did not finish and whose data may be inconsistent."""
    return _rewrite_marker(table).read_note().split()


@contextmanager
def rewriting(table: DayTable, days: Sequence[str]) -> Iterator[None]:
    """Mark ``days`` as incomplete until the enclosed write succeeds."""
    marker = _rewrite_marker(table)
    if list_incomplete_partitions(table) != list(days):
        marker.write_note(" ".join(days))
    yield
    marker.write_note("")


@dataclass(frozen=True)
class DerivedTable:
    """Incrementally maintains ``result`` as ``derive(all facts so far)`` without rescanning the history.

    State is stored in day partitions rather than executor memory, so no watermark is needed and late rows
    are never dropped. Each batch reads only the affected partitions and recomputes only the affected keys.

    Attributes:
        evidence: table of reduced facts. A replayed batch is appended again, so ``derive`` must ignore duplicates.
        result: output table for downstream consumers.
        derive: computes result rows from ``evidence`` rows.
        keys: grouping columns shared by both tables; each group must be computable independently.
        reach: day offsets; facts for day ``d`` can affect results from ``d + reach[0]`` to ``d + reach[1]``.
    """

    evidence: DayTable
    result: DayTable
    derive: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    reach: tuple[int, int] = (0, 0)

    def absorb(self, facts: DataFrame) -> None:
        """Append a batch of facts and refresh the result, removing stale rows."""
        with scratch_space(self.result.spark):
            incomplete_days = list_incomplete_partitions(self.result)
            if incomplete_days or not self.keys or not self.result.days():
                days = sorted({*incomplete_days, *self._store(facts)})
                self._replace(self.derive(self._evidence_for(days)), days)
                return
            with cached(facts):
                if days := self._store(facts):
                    self._replace(self._with_touched_keys_redone(facts, days), days)

    def absorbing(
        self, extract_facts: Callable[[DataFrame], DataFrame]
    ) -> Callable[[DataFrame], None]:
        """Return a micro-batch handler that extracts each batch's facts and passes them to :meth:`absorb`."""
        return lambda batch: self.absorb(extract_facts(batch))

    def _store(self, facts: DataFrame) -> list[str]:
        return expand_days(self.evidence.append(facts), *self.reach)

    def _evidence_for(self, days: list[str]) -> DataFrame:
        start, end = self.reach
        return self.evidence.read(expand_days(days, -end, -start))

    def _with_touched_keys_redone(self, facts: DataFrame, days: list[str]) -> DataFrame:
        start, end = self.reach
        day_col = self.evidence.day_column
        affected = materialize(expand_key_days(facts, self.keys, day_col, start, end))
        required = (
            materialize(expand_key_days(affected, self.keys, day_col, -end, -start))
            if any(self.reach)
            else affected
        )
        derived = self.derive(
            skew_join(self._evidence_for(days), required, required.columns, "left_semi")
        )
        affected = affected.withColumnRenamed(day_col, self.result.day_column)
        unchanged = skew_join(
            self.result.read(days), affected, affected.columns, "left_anti"
        )
        return unchanged.unionByName(
            skew_join(derived, affected, affected.columns, "left_semi").select(
                *unchanged.columns
            )
        )

    def _replace(self, df: DataFrame, days: list[str]) -> None:
        if not days:
            return
        existing_days = set(days).intersection(self.result.days())
        with rewriting(self.result, days):
            self.result.replace_days(
                df.filter(col(self.result.day_column).isin(days)), existing_days
            )
