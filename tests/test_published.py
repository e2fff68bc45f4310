"""Test that a published table stays complete at its fixed path when a write is interrupted."""

from unittest.mock import patch

import pytest

from firmlake.sinks import published
from firmlake.sinks.published import PublishedTable
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_at


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_direct_read_sees_only_latest_committed_version(spark, tmp_path, format):
    table = PublishedTable(spark, f"{tmp_path}/table", format)
    table.replace(spark.range(3))
    table.replace(table.read().where("id > 0"))
    with stopped_at("table"):
        table.replace(spark.range(9))
    assert collect_sorted_rows(
        spark.read.load(table.path, format, recursiveFileLookup=True)
    ) == [(1,), (2,)]
    assert [
        spark.read.load(folder, format).count() for folder in table.earlier_editions()
    ] == [3]


def test_recovers_from_interrupted_directory_swap(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/table")
    original_rename = published.rename
    table.replace(spark.range(1))

    def rename_then_fail(*args):
        original_rename(*args)
        raise RuntimeError("stopped by the test")

    with patch.object(published, "rename", rename_then_fail), pytest.raises(
        RuntimeError
    ):
        table.replace(spark.range(2))
    assert table.exists() and table.read().count() == 2


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        PublishedTable(spark, str(tmp_path)).replace(spark.range(1))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
