"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.llm.support import has_python_operator


@pytest.fixture(scope="session")
def sample_texts(sample_lake) -> dict[int, str]:
    """Return the sample document texts, keyed and ordered by document ID."""
    columns = (
        pq.read_table(f"{sample_lake}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if any Parquet write runs Python on the executors."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not has_python_operator(writer._df)
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
