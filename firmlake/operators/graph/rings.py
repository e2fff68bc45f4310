"""Strongly connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.graph.blocks import Block, map_blocks
from firmlake.operators.graph.components import canonicalize_cluster_labels
from firmlake.operators.graph.paths import nearest_source
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import skew_join
from firmlake.tasks import register_pickle_by_value
from firmlake.workspace import materialize, materialize_counted, drop_scratch_tables

register_pickle_by_value(__name__)

# Keep trimming while each pass removes more than this fraction of the edges.
_MIN_TRIM_FRACTION = 0.02


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with its component's smallest node (``ring``) and the component's ``size``.

    Finds each node's lowest-ranked ancestor and descendant. If they are the same pivot, the node is in
    that pivot's component. An edge whose endpoints have different pivots can't be inside a component,
    so such edges are dropped and the search repeats on the rest. Ranks are hashes, which keeps the
    number of searches logarithmic regardless of node IDs.
    """
    edges, edge_count = materialize_counted(edges.select("src", "dst").distinct())
    assignments = [edges.where("false").selectExpr("src AS node", "src AS pivot")]
    while edge_count:
        edges = _trim_edges(edges, edge_count)
        pivots = materialize(_find_pivots(edges, seed=len(assignments)))
        with_src_pivots = skew_join(edges, pivots.toDF("src", "above", "below"), "src")
        same_pivot_edges = materialize(
            skew_join(
                with_src_pivots,
                pivots.toDF("dst", "above", "below"),
                ["dst", "above", "below"],
            )
        )
        assignments.append(
            same_pivot_edges.where("above = below").selectExpr(
                "src AS node", "above AS pivot"
            )
        )
        edges, edge_count = materialize_counted(
            same_pivot_edges.where("above <> below").select("src", "dst")
        )
    return canonicalize_cluster_labels(
        union_by_name(*assignments).distinct(), "pivot", "ring"
    )


def _trim_edges(edges: DataFrame, edge_count: int) -> DataFrame:
    """Iteratively remove edges from source nodes or to sink nodes. This cheaply prunes most of a hierarchy."""
    while True:
        degrees = (
            edges.selectExpr(
                "stack(2, src, 0, 1, dst, 1, 0) AS (node, arriving, leaving)"
            )
            .groupBy("node")
            .agg(F.sum("arriving").alias("arriving"), F.sum("leaving").alias("leaving"))
        )
        with_in_degree = skew_join(
            edges, degrees.selectExpr("node AS src", "arriving"), "src"
        )
        with_degrees = skew_join(
            with_in_degree, degrees.selectExpr("node AS dst", "leaving"), "dst"
        )
        remaining_edges, remaining_count = materialize_counted(
            map_blocks(with_degrees, "src string, dst string", _trim_block)
        )
        drop_scratch_tables(edges)
        edges = remaining_edges
        if (
            remaining_count >= edge_count * (1 - _MIN_TRIM_FRACTION)
            or not remaining_count
        ):
            return edges
        edge_count = remaining_count


def _trim_block(block: Block) -> dict:
    """Trim one block, decrementing global degrees as edges are removed and cascading when a degree reaches zero."""
    keep_mask = np.ones(len(block.rows), bool)
    for from_nodes, to_nodes, degree_col in (
        (block.src, block.dst, "arriving"),
        (block.dst, block.src, "leaving"),
    ):
        edges_at = block.edges_by(from_nodes)
        degrees = np.full(len(block.nodes), -1)
        degrees[from_nodes] = block.rows[degree_col]
        zero_degree_nodes = np.flatnonzero(degrees == 0).tolist()
        while zero_degree_nodes:
            for edge in edges_at(zero_degree_nodes.pop()):
                keep_mask[edge] = False
                degrees[to_nodes[edge]] -= 1
                if degrees[to_nodes[edge]] == 0:
                    zero_degree_nodes.append(to_nodes[edge])
    return {column: block.rows[column].filter(keep_mask) for column in ("src", "dst")}


def _find_pivots(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's lowest-ranked ancestor and descendant in one search of the graph (+) and its reverse (-)."""
    combined_edges = edges.selectExpr(
        "stack(2, '+' || src, '+' || dst, '-' || dst, '-' || src) AS (src, dst)",
        "0 AS length",
    )
    seeds = combined_edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    ranked_seeds = seeds.selectExpr(
        "node",
        f"xxhash64({seed}, substring(node, 2)) || ':' || substring(node, 2) AS source",
    )
    return (
        nearest_source(combined_edges, ranked_seeds)
        .groupBy(F.expr("substring(node, 2) AS name"))
        .agg(
            F.expr("max(source) FILTER (WHERE startswith(node, '+')) AS above"),
            F.expr("max(source) FILTER (WHERE startswith(node, '-')) AS below"),
        )
    )
