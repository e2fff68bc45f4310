"""Inject failures into a job's writes."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_at(folder: str, finished: bool = False):
    """Inject a failure at the first write to ``folder`` and assert that the block raises it.

    If ``finished`` is true, the write commits first. Otherwise its files are left without a ``_SUCCESS`` marker.
    """

    def inject_failure(original_write):
        def write_and_fail(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
            original_write(writer, path, *args, **kwargs)
            if f"/{folder}/" in path:
                if not finished:
                    Path(path, "_SUCCESS").unlink()
                raise RuntimeError("stopped by the test")

        return write_and_fail

    patched_methods = {
        "parquet": inject_failure(DataFrameWriter.parquet),
        "save": inject_failure(DataFrameWriter.save),
    }
    with patch.multiple(DataFrameWriter, **patched_methods), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
