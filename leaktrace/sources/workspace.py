"""Scratch space on the cluster's shared storage, for intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from leaktrace.sources.files import SharedPath

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leaktrace-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/leaktrace/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output directory: ``out_dir`` if set, otherwise a new scratch directory for an ad hoc run."""
    return str(out_dir).rstrip("/") if out_dir else new_scratch_dir(spark, "output")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that :func:`materialize` created inside the block.

    A job's result may depend on these tables, so it must be written or displayed inside the block.
    """
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            SharedPath(spark, path).remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table on shared storage and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics, so
    downstream joins broadcast the table only if it is actually small.
    """
    return materialize_with_cleanup(rows.sparkSession, lambda: rows, partition_by)


def materialize_with_cleanup(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize the result of ``build_df()``, then delete the intermediate scratch tables it created."""
    path = new_scratch_dir(spark, "scratch")
    with scratch_space(spark):
        df = build_df()
        df.write.parquet(path, partitionBy=partition_by)
    _scratch_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    return materialize_with_metric(rows, count("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
