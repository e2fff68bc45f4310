"""Run the task-local steps of graph algorithms on blocks of edges.

This is the graph equivalent of a partial aggregation. A block is any bounded-size batch of edges. How edges are
split into blocks affects only the number of iterations, never the result.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of Arrow batches a task holds in memory: half a million edges with Spark's default batch size.
BATCHES_PER_BLOCK = 50


class Block(NamedTuple):
    """A batch of edge ``rows``. ``src`` and ``dst`` are the indices of their endpoints in the distinct ``nodes``."""

    rows: pa.RecordBatch
    nodes: pa.Array
    src: np.ndarray
    dst: np.ndarray

    def edges_by(self, endpoints: np.ndarray) -> Callable[[int], list[int]]:
        """Return a function that maps a node to the indices of the edges with that node in ``endpoints``."""
        order = np.argsort(endpoints)
        offsets = np.searchsorted(endpoints[order], np.arange(len(self.nodes) + 1))
        return lambda node: order[offsets[node] : offsets[node + 1]].tolist()


def map_blocks(
    edges: DataFrame, schema_ddl: str, func: Callable[[Block], Mapping]
) -> DataFrame:
    """Apply ``func`` to each block. It must return a mapping from each column name in ``schema_ddl`` to its values."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
            rows = pa.concat_batches(block_batches)
            endpoints = pa.concat_arrays([rows["src"], rows["dst"]]).dictionary_encode()
            values = func(
                Block(
                    rows,
                    endpoints.dictionary,
                    *np.split(endpoints.indices.to_numpy(), 2),
                )
            )
            yield pa.record_batch(
                [pa.array(values[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return edges.mapInArrow(process_partition, schema)
