"""Shared fixtures for the Spark session and feed directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaktrace.session import build_session
from tests.feeds import write_feeds
from tests.hostile import generate_fuzz_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many short queries, for which the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # This zone has a DST gap from 00:00 to 01:00 on 2014-10-19, which must not affect any result.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory containing the sample feeds at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_dir) -> str:
    return str(sample_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(sample_dir) -> str:
    return str(sample_dir / "sf0.1")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("hostile"), **generate_fuzz_rows(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "hostile", "empty"])
def any_feeds(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def feeds(tmp_path_factory):
    """Return a factory that writes the given rows to a new feed directory."""
    return lambda **rows_by_feed: write_feeds(
        tmp_path_factory.mktemp("feeds"), **rows_by_feed
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, using Arrow to avoid starting Python workers."""

    def create_df(rows: list[tuple], ddl: str) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings and restore them after the test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects a failure and expects the enclosed job to raise it.

    The failure occurs just before ``target.method`` would run with arguments that satisfy ``when``.
    """

    @contextmanager
    def inject_failure(
        target: type, method: str, when: Callable[..., bool] = lambda *_: True
    ) -> Iterator[None]:
        original = getattr(target, method)

        def fail_or_delegate(*args):
            if when(*args):
                raise RuntimeError("stopped by the test")
            return original(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, method, fail_or_delegate)
            yield

    return inject_failure
