"""Union-find over an edge table, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import store_with_metrics
from firmlake.operators.joins import is_broadcastable, lookup_join, skew_join


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of materialized (``a``, ``b``) edges to its ``root``, the component's minimum node.

    Each edge is a parent pointer from its larger to its smaller endpoint. Each iteration compresses paths by pointer
    jumping, and unions trees by attaching a node's parents to the smallest of them. The table never grows, and
    iteration stops when no pointer changes (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    High-degree roots only go through aggregations and joins that can be split across tasks.
    """
    pointers = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        # Neither aggregate has more rows than the materialized pointers, so one size check covers both.
        maybe_broadcast = F.broadcast if is_broadcastable(pointers) else lambda df: df
        grandparents = maybe_broadcast(
            _min_parents(pointers).withColumnRenamed("node", "parent")
        )
        compressed = skew_join(
            pointers.select("node", "parent"), grandparents, "parent", "left"
        ).selectExpr(
            "node", "coalesce(least, parent) AS parent", "least IS NOT NULL AS moved"
        )
        merged = skew_join(
            compressed, maybe_broadcast(_min_parents(compressed)), "node"
        ).selectExpr(
            "if(parent = least, node, parent) AS node",
            "least AS parent",
            "moved OR parent <> least AS moved",
        )
        deduped = merged.groupBy("node", "parent").agg(
            F.bool_or("moved").alias("moved")
        )
        pointers, num_changed = store_with_metrics(deduped, "count_if(moved)")
        if not num_changed:
            return pointers.selectExpr("node", "parent AS root")


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return lookup_join(df, roots, "node").withColumn("root", F.coalesce("root", "node"))


def _min_parents(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("parent").alias("least"))
