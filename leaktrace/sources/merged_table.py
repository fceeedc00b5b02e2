"""Merge-on-read keyed tables whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit
from pyspark.sql.types import StructField, StructType

from leaktrace.operators.joins import skew_join
from leaktrace.session import run_concurrently
from leaktrace.sources.day_table import conform_to_schema, empty_dataframe
from leaktrace.sources.files import SharedPath
from leaktrace.sources.schemas import BOOLEAN
from leaktrace.sources.workspace import materialize_with_metric

# When a table has more layers than this, the most recent ones are compacted into one.
MAX_LAYERS = 6


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Files are sorted by the first key column, so lookups on it can skip data."""

    name: str
    schema: StructType
    keys: tuple[str, ...]

    @property
    def layer_schema(self) -> StructType:
        return StructType([*self.schema, StructField("removed", BOOLEAN)])


class _Layer(NamedTuple):
    folder: int
    rows: int


class StagedChanges(NamedTuple):
    """Changes that are written but not yet committed. ``rows`` reads them back, including the ``removed`` flag."""

    layer: _Layer
    rows: DataFrame


@dataclass(frozen=True)
class MergedState:
    """A set of keyed tables under ``path`` that are updated atomically.

    A merge writes only the changed rows, as a Parquet *layer* that overrides earlier layers. The manifest listing
    the layers is written last, so an interrupted merge commits nothing and can be retried. Directories no longer
    in the manifest are overwritten by later merges.
    """

    spark: SparkSession
    path: str

    def read(self, table: KeyedTable, key_filter: Column | None = None) -> DataFrame:
        """Read the table as of the last committed merge, optionally filtered by a predicate on its keys."""
        return _current(self.spark, table, self._scans(table, key_filter))

    def lookup(
        self, table: KeyedTable, keys_df: DataFrame, key_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys_df``, whose columns are a subset of the key columns."""
        if not (scans := self._scans(table, key_filter)):
            return empty_dataframe(self.spark, table.schema)
        key = col(keys_df.columns[0])
        keys_df, (min_key, max_key) = materialize_with_metric(
            keys_df.distinct(), array(F.min(key), F.max(key))
        )
        pruned = [scan.filter(key.between(min_key, max_key)) for scan in scans]
        return _current(
            self.spark,
            table,
            [skew_join(df, keys_df, keys_df.columns, "left_semi") for df in pruned],
        )

    def stage(self, table: KeyedTable, df: DataFrame) -> StagedChanges:
        """Stage a table's changes ahead of its next :meth:`merge` so that other changes can be derived from them.

        The table is unchanged until they are passed to that merge. Staging again overwrites them.
        """
        layer = self._write(table, df, self._layers().get(table.name, []))
        return StagedChanges(layer, self._scan(table, layer))

    def merge(self, changes: Mapping[KeyedTable, DataFrame | StagedChanges]) -> None:
        """Upsert rows, which must have unique keys. A row with ``removed`` true is a tombstone that deletes its key."""
        manifest = self._layers()
        writes = [
            partial(self._added, table, manifest.get(table.name, []), delta)
            for table, delta in changes.items()
        ]
        manifest.update(
            zip(
                (table.name for table in changes),
                run_concurrently(self.spark, writes),
                strict=True,
            )
        )
        self._note.write_note(json.dumps(manifest))

    @property
    def _note(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_merged_layers")

    def _layers(self) -> dict[str, list[_Layer]]:
        manifest = json.loads(self._note.read_note() or "{}")
        return {
            name: [_Layer(*layer) for layer in layers]
            for name, layers in manifest.items()
        }

    def _scan(self, table: KeyedTable, layer: _Layer) -> DataFrame:
        return self.spark.read.schema(table.layer_schema).parquet(
            f"{self.path}/{table.name}/{layer.folder}"
        )

    def _scans(self, table: KeyedTable, key_filter: Column | None) -> list[DataFrame]:
        scans = [
            self._scan(table, layer) for layer in self._layers().get(table.name, [])
        ]
        return (
            scans if key_filter is None else [scan.filter(key_filter) for scan in scans]
        )

    def _added(
        self, table: KeyedTable, layers: list[_Layer], delta: DataFrame | StagedChanges
    ) -> list[_Layer]:
        """Add a layer. A large old layer is compacted only once the newer layers together have as many rows."""
        new_layer = (
            delta.layer
            if isinstance(delta, StagedChanges)
            else self._write(table, delta, layers)
        )
        layers = [*layers, new_layer] if new_layer.rows else layers
        if len(layers) <= MAX_LAYERS:
            return layers
        start = 0
        while start < MAX_LAYERS // 2 and layers[start].rows > sum(
            layer.rows for layer in layers[start + 1 :]
        ):
            start += 1
        compacted = _get_latest_records(
            table, [self._scan(table, layer) for layer in layers[start:]]
        )
        return [
            *layers[:start],
            self._write(
                table, compacted if start else compacted.filter(~col("removed")), layers
            ),
        ]

    def _write(
        self, table: KeyedTable, df: DataFrame, active_layers: list[_Layer]
    ) -> _Layer:
        layer_id = next(
            i for i in count() if all(i != layer.folder for layer in active_layers)
        )
        df = df if "removed" in df.columns else df.withColumn("removed", lit(False))
        metrics = Observation()
        df = conform_to_schema(df, table.layer_schema).observe(
            metrics, F.count("*").alias("rows")
        )
        df.sortWithinPartitions(table.keys[0]).write.parquet(
            f"{self.path}/{table.name}/{layer_id}", "overwrite"
        )
        return _Layer(layer_id, metrics.get["rows"])


def _get_latest_records(table: KeyedTable, layers: list[DataFrame]) -> DataFrame:
    """Deduplicate by key, keeping the row from the most recent layer."""
    if len(layers) == 1:
        return layers[0]
    versioned = reduce(
        DataFrame.unionByName,
        (df.withColumn("_layer", lit(i)) for i, df in enumerate(layers)),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*table.keys).orderBy(desc("_layer"))
    )
    return (
        versioned.withColumn("_layer", row_number)
        .filter(col("_layer") == 1)
        .drop("_layer")
    )


def _current(
    spark: SparkSession, table: KeyedTable, layers: list[DataFrame]
) -> DataFrame:
    """Merge layers into the current snapshot. The much larger base layer is not shuffled while the deltas are small."""
    if not layers:
        return empty_dataframe(spark, table.schema)
    df, *deltas = layers
    if deltas:
        unchanged = skew_join(
            df,
            reduce(DataFrame.unionByName, deltas).select(*table.keys),
            table.keys,
            "left_anti",
        )
        df = unchanged.unionByName(_get_latest_records(table, deltas))
    return df.filter(~col("removed")).drop("removed")
