"""Tests that storage writes are idempotent, modify only the targeted data, and round-trip losslessly."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from leaktrace import jobs
from leaktrace.sources.day_table import DayTable
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.files import SharedPath
from leaktrace.sources.merged_table import MAX_LAYERS, KeyedTable, MergedState
from leaktrace.sources.schemas import LONG, STRING, build_schema
from leaktrace.sources.text_export import from_lines, to_lines
from leaktrace.sources.workspace import materialize, scratch_space, get_checkpoint_root
from tests.compare import assert_rows_equal
from tests.feeds import make_device_location

SCHEMA = "id long, ds string"
FIRST, SECOND = "20141001", "20141002"


@pytest.fixture
def table(spark, frame, out_dir) -> DayTable:
    """Return a table with two daily partitions of one row each."""
    table = DayTable(
        spark, out_dir, build_schema(("id", LONG, "the row"), ("ds", STRING, "its day"))
    )
    table.replace_days(frame([(1, FIRST), (2, SECOND)], SCHEMA))
    return table


def test_replace_day_preserves_other_partitions_even_with_empty_input(table, frame):
    table.replace_day(frame([(3,)], "id int"), SECOND)
    assert_rows_equal(table.read(), [(1, FIRST), (3, SECOND)])
    table.replace_day(frame([], "id int"), SECOND)
    assert_rows_equal(table.read(), [(1, FIRST)])
    assert table.days() == [FIRST, SECOND]


def test_parquet_files_include_column_comments(spark, table, out_dir):
    assert spark.read.parquet(out_dir).schema["id"].metadata == {"comment": "the row"}


def test_failed_overwrite_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_day(spark.range(8).selectExpr("7 div (7 - id) AS id"), SECOND)
    assert_rows_equal(table.read(), [(1, FIRST), (2, SECOND)])


def test_replace_day_removes_partition_metadata(table, frame):
    table.record(FIRST).write_note("done")
    assert table.read_day(FIRST).count() == 1
    table.replace_day(frame([(3,)], "id int"), FIRST)
    assert not table.record(FIRST).exists()


def test_replace_day_rejects_path_traversal(table, frame):
    with pytest.raises(ValueError, match="yyyyMMdd"):
        table.replace_day(frame([], "id int"), f"{FIRST}/..")


def test_append_new_skips_existing_keys_and_uncommitted_files(table, frame, out_dir):
    uncommitted_file = Path(
        out_dir,
        "_temporary",
        "0",
        "task_1_0000_m_000000",
        f"ds={FIRST}",
        "part-killed.parquet",
    )
    uncommitted_file.parent.mkdir(parents=True)
    uncommitted_file.write_bytes(
        next(Path(out_dir, f"ds={FIRST}").glob("part-*")).read_bytes()
    )
    table.append_new(frame([(1, FIRST), (2, FIRST)], SCHEMA), ["id"])
    assert_rows_equal(table.read(), [(1, FIRST), (2, FIRST), (2, SECOND)])


def test_interrupted_note_write_preserves_previous_value(spark, tmp_path):
    note_path = SharedPath(spark, f"{tmp_path}/note")
    note_path.write_note("complete")
    # Simulate a writer that crashes right after creating its file, leaving it empty.
    Path(tmp_path, "note.spare").touch()
    assert note_path.read_note() == "complete"
    for text in ("second", "", "fourth"):
        note_path.write_note(text)
        assert note_path.read_note() == text


def test_merge_applies_upserts_and_deletes_within_layer_limit(spark, frame, out_dir):
    table = KeyedTable(
        "counts",
        build_schema(("id", LONG, "the key"), ("n", LONG, "its value")),
        ("id",),
    )
    state = MergedState(spark, out_dir)
    expected = dict.fromkeys(range(40), 0)
    state.merge({table: frame(list(expected.items()), "id long, n long")})
    for n in range(1, MAX_LAYERS + 3):
        changes = [(n - 1, n, False), (n, None, True), (20 + n, 0, True)]
        state.merge({table: frame(changes, "id long, n long, removed boolean")})
        expected[n - 1] = n
        del expected[n], expected[20 + n]
    assert_rows_equal(state.read(table), expected.items())
    assert_rows_equal(
        state.lookup(table, frame([(1,), (21,), (39,)], "id long")), [(1, 2), (39, 0)]
    )
    assert (
        len({Path(file).parent for file in state.read(table).inputFiles()})
        <= MAX_LAYERS
    )


def test_staged_changes_are_readable_but_not_applied_until_merged(
    spark, frame, out_dir
):
    table = KeyedTable(
        "counts",
        build_schema(("id", LONG, "the key"), ("n", LONG, "its value")),
        ("id",),
    )
    state = MergedState(spark, out_dir)
    state.merge({table: frame([(1, 0), (2, 0)], "id long, n long")})
    state.stage(table, frame([(3, 9)], "id long, n long"))
    staged = state.stage(table, frame([(2, 5)], "id long, n long"))
    assert_rows_equal(staged.rows, [(2, 5, False)])
    assert_rows_equal(state.read(table), [(1, 0), (2, 0)])
    files_before_merge = set(Path(out_dir).rglob("part-*"))
    state.merge({table: staged})
    assert_rows_equal(state.read(table), [(1, 0), (2, 5)])
    assert set(Path(out_dir).rglob("part-*")) == files_before_merge


def test_text_export_round_trips_special_characters_and_nulls(spark, frame, out_dir):
    fragments = [
        "\ufeff",
        "",
        "\\",
        "\t",
        "\n",
        "\r",
        "t",
        "N",
        "ufeff",
        '"',
        " ",
        "\0",
        "\U00020000",
    ]
    rows = [("".join(parts), None) for parts in product(fragments, repeat=3)] + [
        (None, ""),
        ("", ""),
    ]
    to_lines(frame(rows, "a string, b string")).write.text(out_dir)
    assert_rows_equal(from_lines(spark.read.text(out_dir), ["a", "b"]), rows)


def test_reads_feeds_from_catalog_tables(spark, feeds):
    spark.sql("CREATE DATABASE positions")
    locations_df = read_feed(
        spark,
        feeds(device_locations=[make_device_location("a", "甲市")]),
        "device_locations",
    )
    locations_df.write.partitionBy("event_day").saveAsTable(
        "positions.device_locations"
    )
    assert_rows_equal(
        jobs.device_city_export(spark, "catalog:positions"), [("a", "甲")]
    )
    assert_rows_equal(
        jobs.stream_device_city_pairs(spark, "catalog:positions"),
        [("20141226", "a", "甲")],
    )


def test_scratch_space_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    paths_before = set(Path(get_checkpoint_root(spark), "leaktrace").iterdir())
    with scratch_space(spark):
        materialize(spark.range(5))
        assert (
            len(
                set(Path(get_checkpoint_root(spark), "leaktrace").iterdir())
                - paths_before
            )
            == 1
        )
    assert set(Path(get_checkpoint_root(spark), "leaktrace").iterdir()) == paths_before
    assert existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_checkpoint_root(cluster_session) == "hdfs:///shared"
