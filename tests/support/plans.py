"""Helpers for inspecting a job's materialized DataFrames and physical plan metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def stored_steps() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written as Parquet inside the ``with`` block. The list is populated on exit."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        written_dfs = []
        yield written_dfs
        written_dfs += (call.args[0]._df for call in write_spy.call_args_list)


def rows_scanned(frame: DataFrame) -> int:
    """Execute the DataFrame and return the total rows output by its scans. Requires AQE to be disabled."""
    frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


def count_shuffled_rows(frame: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written. Requires AQE to be disabled."""
    frame.collect()
    nodes = [frame._jdf.queryExecution().executedPlan()]
    row_count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += (
            node.children().apply(index) for index in range(node.children().size())
        )
    return row_count
