"""Row-by-row work inside tasks, for steps that read or write files."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_BATCH_ROWS = 1000
_MAX_BATCH_BYTES = 8 << 20


def map_rows(
    frame: DataFrame, columns: str, work: Callable[[Iterator[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Let ``work`` turn each partition's rows into rows of the declared ``columns``, moved in small Arrow batches."""
    schema = StructType.fromDDL(columns)
    fields = to_arrow_schema(schema)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_BATCH_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _MAX_BATCH_ROWS).columns
                    )
                )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), fields)],
            fields,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in work(rows_of(batches)):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, bytes | str))
            if len(held) == _MAX_BATCH_ROWS or size >= _MAX_BATCH_BYTES:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    return frame.mapInArrow(run, schema)
