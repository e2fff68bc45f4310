"""Test that stored tables stay consistent when writes are interrupted or retried."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from firmlake.sinks import versioned
from firmlake.sinks.catalog import recreate_managed_table
from firmlake.sinks.external import save_as
from firmlake.sinks.versioned import VersionedTable
from firmlake.workspace import materialize, scratch_scope
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_at


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table")


def test_overwrite_can_read_from_target_table(table, frame):
    table.overwrite(frame(("a", 1)))
    table.overwrite(table.read().selectExpr("key", "value + 1 AS value"))
    assert collect_sorted_rows(table.read()) == [("a", 2)]
    assert len(table.current_folders()) == len(table.superseded_folders()) == 1


def test_uncommitted_write_is_not_visible(table, frame):
    with stopped_at("table"):
        table.overwrite(frame(("a", 0)))
    assert not table.exists()
    table.overwrite(frame(("a", 1)))
    with stopped_at("table"):
        table.merge(frame(("a", 2)), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_read_raises_without_writes_or_schema(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_per_batch(table, frame):
    with stopped_at("table"):
        table.append(frame(("a", 1)), batch=1)
    for batch_id in (11, 1, 1):
        table.append(frame(("a", batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 11)]


def test_merge_upserts_and_deletes_by_key(spark, table, frame):
    table.overwrite(frame(("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 1), (None, 1)))
    table.merge(frame(("a", 3), ("d", 1), (None, 2)), ["key"], delete=frame(("c", 0)))
    table.merge(frame(("c", 4), ("c", 4)), ["key"], delete=frame(("d", 0)))
    expected = [(None, 2), ("a", 3), ("b", 1), ("b", 1), ("c", 4), ("c", 4)]
    assert collect_sorted_rows(VersionedTable(spark, table.path).read()) == expected
    table.append(frame(("d", 5)), batch=0)
    assert collect_sorted_rows(table.read()) == [*expected, ("d", 5)]


def test_accumulated_merges_are_compacted_into_plain_parquet(
    spark, table, frame, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGES_BEFORE_COMPACTION", 2)
    for value in range(3):
        table.merge(frame(("a", value), (str(value), value)), ["key"])
    [folder] = table.current_folders()
    assert collect_sorted_rows(spark.read.parquet(folder)) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
        ("a", 2),
    ]


def test_recreate_managed_table_replaces_data_and_schema(spark, frame, tmp_path):
    recreate_managed_table(frame(("a", 1)), "sinks.example", str(tmp_path))
    recreate_managed_table(
        frame(("b", 2)).drop("value"), "sinks.example", str(tmp_path)
    )
    assert collect_sorted_rows(spark.table("sinks.example")) == [("b",)]
    assert spark.catalog.getTable("sinks.example").tableType == "MANAGED"


def test_save_as_does_not_overwrite_existing_files(spark, frame, tmp_path):
    save_as(frame(("a", 1)), f"{tmp_path}/out", "orc")
    with pytest.raises(AnalysisException, match="already exists"):
        save_as(frame(("b", 2)), f"{tmp_path}/out", "orc")
    assert collect_sorted_rows(spark.read.orc(f"{tmp_path}/out")) == [("a", 1)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, frame):
    outer_df = materialize(frame(("a", 1)))
    with scratch_scope(spark):
        [scratch_file] = (
            Path(uri.removeprefix("file://"))
            for uri in materialize(frame(("b", 2))).inputFiles()
        )
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists()
    assert collect_sorted_rows(outer_df) == [("a", 1)]
