"""Day-partitioned tables with retry-safe writes."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from leaktrace.days import parse_day
from leaktrace.sources.files import SharedPath

_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(
        *(
            col(field.name)
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def isolated_append_options() -> dict[str, str]:
    """Return write options that prevent an append from committing files left behind by a killed append."""
    return {"mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))}


@dataclass(frozen=True)
class DayTable:
    """A directory of ``<day_column>=yyyyMMdd`` partitions, created on first write.

    ``schema`` includes the partition column. An overwritten partition keeps its old rows until the new ones are
    fully written. Concurrent writers to the same table are not supported. If the table has a catalog ``name``,
    every write registers its partitions in the catalog.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "ds"
    file_format: str = "parquet"
    name: str | None = None

    def in_database(self, database: str | None) -> DayTable:
        """Return this table bound to ``database`` under its directory name. An existing table keeps its location."""
        if not database:
            return self
        name = f"{database}.{self.path.rpartition('/')[2]}"
        path = self.path
        if self.spark.catalog.tableExists(name):
            (metadata,) = self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
            ).first()
            path = json.loads(metadata)["location"]
        elif not self.spark.catalog.databaseExists(database):
            raise ValueError(f"the catalog has no database {database}")
        return replace(self, path=path, name=name)

    def days(self) -> list[str]:
        """List the days that have a partition, in ascending order."""
        prefix = f"{self.day_column}="
        names = SharedPath(self.spark, self.path).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def files(self, day: str) -> list[str]:
        """List the names of a partition's data files."""
        names = SharedPath(self.spark, self._partition(day)).names()
        return [name for name in names if not name.startswith(("_", "."))]

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing the files of other partitions."""
        selected_days = (
            self.days() if days is None else sorted(set(days).intersection(self.days()))
        )
        if not selected_days:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = (
            [self.path]
            if days is None
            else [self._partition(day) for day in selected_days]
        )
        return reader.load(paths, self.file_format).select(*self.schema.names)

    def read_day(self, day: str) -> DataFrame:
        """Read one existing partition, without the partition column."""
        if self.name:
            return (
                self.spark.table(self.name)
                .filter(col(self.day_column) == day)
                .drop(self.day_column)
            )
        return self.spark.read.load(
            self._partition(day), self.file_format, self._file_schema
        )

    def record(self, day: str) -> SharedPath:
        """Return the path of a partition's completion marker. Overwriting the partition removes the marker."""
        return SharedPath(self.spark, f"{self._partition(day)}/_finished")

    def replace_day(self, df: DataFrame, day: str) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty. Other partitions are unchanged."""
        if not SharedPath(self.spark, self._partition(day)).exists():
            self._write_in_place(df, day)
        elif not self._write(
            df.withColumn(self.day_column, lit(day)),
            "overwrite",
            _DYNAMIC_OVERWRITE_OPTIONS,
        ):
            self._write_in_place(empty_dataframe(self.spark, self.schema), day)
        self.publish()

    def replace_days(
        self, df: DataFrame, days: Iterable[str] = (), bucket: Column | None = None
    ) -> None:
        """Overwrite every partition present in ``df`` in one pass, and leave the rest of ``days`` empty.

        If ``bucket`` is given, each partition gets at most one file per bucket value.
        """
        df = (
            self._gathered_by_day(df)
            if bucket is None
            else df.repartition(self.day_column, bucket)
        )
        written_days = self._write(df, "overwrite", _DYNAMIC_OVERWRITE_OPTIONS)
        for day in sorted(set(days).difference(written_days)):
            partition = SharedPath(self.spark, self._partition(day))
            if partition.names():
                self._write_in_place(empty_dataframe(self.spark, self.schema), day)
            else:
                partition.make_folder()
        self.publish()

    def append(self, df: DataFrame) -> list[str]:
        """Append rows to their partitions and return the days written."""
        written_days = self._write(
            self._gathered_by_day(df), "append", isolated_append_options()
        )
        self.publish()
        return written_days

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not already in their partition. Keys must be non-null and unique in ``df``.

        Reads only the key columns, pruned to the partitions and the range of the first key in ``df``.
        Idempotent: a retry, even after a partial write, appends only the missing rows.
        """
        if self.days():
            days, min_key, max_key = df.agg(
                collect_set(self.day_column), F.min(keys[0]), F.max(keys[0])
            ).first()
            existing_df = self.read(days).filter(col(keys[0]).between(min_key, max_key))
            df = df.join(existing_df, [self.day_column, *keys], "left_anti")
        self.append(df)

    def publish(self) -> None:
        """Register a named table and all its partitions in the catalog, creating the table if needed."""
        if not self.name:
            return
        SharedPath(self.spark, self.path).make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            f"USING {self.file_format} PARTITIONED BY ({self.day_column}) LOCATION :path",
            args={"name": self.name, "path": self.path},
        )
        self.spark.catalog.recoverPartitions(self.name)

    @property
    def _file_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name != self.day_column]
        )

    def _partition(self, day: str) -> str:
        parse_day(day)
        return f"{self.path}/{self.day_column}={day}"

    def _write_in_place(self, df: DataFrame, day: str) -> None:
        """Write directly to a partition, skipping staging and sorting. Use when it is new or ``df`` is empty."""
        conform_to_schema(df, self._file_schema).write.save(
            self._partition(day), self.file_format, "overwrite"
        )

    def _gathered_by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance by day so that a small partition gets one file and a large one is split across tasks."""
        return df.hint("rebalance", self.day_column)

    def _write(self, df: DataFrame, mode: str, options: dict[str, str]) -> list[str]:
        metrics = Observation()
        observed_df = conform_to_schema(df, self.schema).observe(
            metrics, collect_set(self.day_column).alias("days")
        )
        observed_df.write.save(
            self.path, self.file_format, mode, self.day_column, **options
        )
        return sorted(metrics.get["days"])
