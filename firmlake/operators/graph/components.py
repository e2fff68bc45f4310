"""Connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.graph.blocks import Block, map_blocks
from firmlake.operators.joins import skew_join
from firmlake.tasks import register_pickle_by_value
from firmlake.workspace import materialize, materialize_counted, drop_scratch_tables

register_pickle_by_value(__name__)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with its ``component`` (identified by its minimum node) and the component ``size``.

    Edges are undirected and are contracted until none remain. The graph shrinks by a constant factor in
    each iteration, so the number of iterations is logarithmic for any topology, and the total cost is a
    small multiple of the first iteration's (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    merges = []
    edges, num_edges = materialize_counted(_canonicalize_edges(edges))
    while num_edges:
        mapping = materialize(_merge_targets(edges, seed=len(merges)))
        merges.append(mapping)
        contracted, num_edges = materialize_counted(
            _canonicalize_edges(
                _remap_nodes(_remap_nodes(edges, "src", mapping), "dst", mapping)
            )
        )
        drop_scratch_tables(edges)
        edges = contracted

    if not merges:
        return nodes.selectExpr("node", "node AS component", "1L AS size")
    final = merges.pop()
    while merges:
        earlier, later = merges.pop(), final
        final = materialize(_remap_nodes(earlier, "target", later))
        drop_scratch_tables(earlier, later)
    labelled = nodes.join(
        canonicalize_cluster_labels(final, "target", "component"), "node", "left"
    )
    return labelled.selectExpr(
        "node", "coalesce(component, node) AS component", "coalesce(size, 1) AS size"
    )


def canonicalize_cluster_labels(
    labelled: DataFrame, label_column: str, output_column: str
) -> DataFrame:
    """Replace each ``node``'s arbitrary label with its cluster's minimum node, and add the cluster ``size``."""
    clusters = labelled.groupBy(label_column).agg(
        F.min("node").alias(output_column), F.count("*").alias("size")
    )
    return skew_join(labelled, clusters, label_column).select(
        "node", output_column, "size"
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse."""
    other_columns = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash (``height``) that it is connected to within any one block.

    The target's hash is at most the minimum over the node's neighbours. As in a partial aggregation, a block
    emits each of its nodes once, so a high-degree node is shuffled once per block instead of once per edge.
    """
    hashed = edges.selectExpr(
        "src",
        "dst",
        *(f"xxhash64({seed}, {col}) AS {col}_height" for col in ("src", "dst")),
    )
    candidates = map_blocks(
        hashed, "node string, target string, height long", _block_merge_targets
    )
    return candidates.groupBy("node").agg(F.min_by("target", "height").alias("target"))


def _block_merge_targets(block: Block) -> dict:
    hashes = np.empty(len(block.nodes), np.int64)
    hashes[block.src], hashes[block.dst] = (
        block.rows["src_height"],
        block.rows["dst_height"],
    )
    hash_order = np.argsort(hashes)
    ranks = np.argsort(hash_order)
    target_idx = hash_order[
        _min_component_labels(ranks[block.src], ranks[block.dst], len(ranks))[ranks]
    ]
    return {
        "node": block.nodes,
        "target": block.nodes.take(target_idx),
        "height": hashes[target_idx],
    }


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node index below ``num_nodes`` with the minimum index in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their targets in ``mapping``, leaving unmapped nodes unchanged."""
    joined = skew_join(
        df, mapping.select("node", "target").toDF(column, "_moved"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_moved", column)).select(df.columns)
