"""Partition edges into tiles by source node once, so that iterative searches don't reshuffle them."""

import math
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join
from firmlake.workspace import materialize_with_metrics, new_scratch_path

# Approximate number of edges a task holds in memory. A node with a higher out-degree is split across tiles.
EDGES_PER_TILE = 200_000

# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class TiledEdges:
    """An ``edges`` table bucketed by ``tile``, and the high-degree nodes (``hubs``) split into several ``parts``."""

    edges: DataFrame
    hubs: DataFrame | None
    count: int

    def route(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``tile`` that may contain edges from its ``src``."""
        replicated = _with_part_counts(df, self.hubs).selectExpr(
            "*", "explode(sequence(0, parts - 1)) AS part"
        )
        return replicated.selectExpr(*df.columns, _tile_expr(self.count))

    def edges_in(self, tile_ids: Collection[int]) -> DataFrame:
        """Return the edges in the given tiles. Bucket pruning skips the other buckets."""
        return (
            self.edges
            if len(tile_ids) == self.count
            else self.edges.where(build_tile_filter(tile_ids))
        )


def build_tile_filter(tile_ids: Collection[int]) -> str:
    """Build a SQL predicate matching rows whose ``tile`` is in ``tile_ids``."""
    return f"tile IN ({', '.join(map(str, tile_ids))})"


@contextmanager
def tiled(edges: DataFrame) -> Iterator[TiledEdges]:
    """Bucket materialized edges by tile. Bucketing requires a catalog table, which is dropped on context exit."""
    spark = edges.sparkSession
    table_name = f"firmlake_edges_{uuid.uuid4().hex}"
    num_tiles = max(1, math.ceil(edges.count() / EDGES_PER_TILE))
    hubs = None
    if num_tiles > 1:
        part_counts = edges.groupBy("src").agg(
            F.ceil(F.count("*") / EDGES_PER_TILE).alias("parts")
        )
        hub_nodes, has_hubs = materialize_with_metrics(
            part_counts.where("parts > 1"), "count(*) > 0"
        )
        hubs = hub_nodes if has_hubs else None
    num_buckets = min(
        num_tiles, int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
    )
    salted_edges = _with_part_counts(edges, hubs).selectExpr(
        "*", "pmod(xxhash64(dst), parts) AS part"
    )
    writer = (
        salted_edges.selectExpr(*edges.columns, _tile_expr(num_tiles))
        .repartition(num_buckets, "tile")
        .write
    )
    writer.bucketBy(num_buckets, "tile").sortBy("tile").saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark)
    )
    try:
        yield TiledEdges(spark.table(table_name), hubs, num_tiles)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _with_part_counts(df: DataFrame, hubs: DataFrame | None) -> DataFrame:
    return (
        df.withColumn("parts", F.lit(1))
        if hubs is None
        else lookup_join(df, hubs, "src").fillna(1, "parts")
    )


def _tile_expr(num_tiles: int) -> str:
    return f"int((pmod(xxhash64(src), {num_tiles}) + part) % {num_tiles}) AS tile"
