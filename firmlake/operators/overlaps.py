"""Exact unions and intersections of many sets, without enumerating all pairs within a large set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import skew_join
from firmlake.workspace import materialize

# Sets up to this size are cheap enough to expand separately for each owner.
SMALL_SET_THRESHOLD = 32


def union_sizes(
    picks: DataFrame, members: DataFrame, small_set_threshold: int = SMALL_SET_THRESHOLD
) -> DataFrame:
    """Count the distinct items in the union of each owner's sets.

    ``picks`` has distinct (``owner``, ``set``) rows and ``members`` distinct (``set``, ``item``) rows; both
    are read several times. The result has ``owner`` and ``items``, for owners with at least one item.

    An owner's largest set is never expanded: its size is counted directly, and items from the other sets
    are anti-joined against it. The remaining large sets are expanded once per distinct combination of
    large sets. A huge set, or a few sets shared by many owners, therefore cost no more than their sizes.
    """
    sized_picks = materialize(
        skew_join(picks, members.groupBy("set").agg(F.count("*").alias("size")), "set")
    )
    is_large = F.col("size") > small_set_threshold
    # A 128-bit order-independent hash identifies a combination of large sets without collecting it.
    fingerprint = [
        F.bit_xor(F.when(is_large, F.xxhash64(F.lit(seed), "set"))) for seed in (0, 1)
    ]
    largest = F.max(F.struct("size", "set"))
    owners = materialize(
        sized_picks.groupBy("owner").agg(
            largest["set"].alias("largest"),
            largest["size"].alias("items"),
            F.when(
                F.count("*") > 1,
                F.struct(largest["set"].alias("largest"), *fingerprint),
            ).alias("choice"),
        )
    )
    multi_set_owners = owners.where("choice IS NOT NULL").drop("items")
    other_sets = materialize(
        skew_join(sized_picks, multi_set_owners, "owner").where("set <> largest")
    )

    def find_items_not_in_largest(sets: DataFrame) -> DataFrame:
        items = skew_join(sets, members, "set").drop("set").distinct()
        return skew_join(
            items,
            members.withColumnRenamed("set", "largest"),
            ["largest", "item"],
            "left_anti",
        )

    large_set_items = materialize(
        find_items_not_in_largest(
            other_sets.where(is_large).select("choice", "largest", "set").distinct()
        )
    )
    small_set_items = find_items_not_in_largest(
        other_sets.where(~is_large).select("owner", "choice", "largest", "set")
    )
    extra_counts = union_by_name(
        skew_join(
            multi_set_owners, large_set_items.groupBy("choice").count(), "choice"
        ).select("owner", "count"),
        skew_join(
            small_set_items, large_set_items, ["choice", "item"], "left_anti"
        ).selectExpr("owner", "1L AS count"),
    )
    totals = owners.join(
        extra_counts.groupBy("owner").agg(F.sum("count").alias("further")),
        "owner",
        "left",
    )
    return totals.selectExpr("owner", "items + coalesce(further, 0) AS items")


def sets_sharing_two_items(members: DataFrame) -> DataFrame:
    """Find the pairs of sets with at least two items in common.

    ``members`` has distinct (``set``, ``item``) rows, both strings, and is read several times. The result
    has ``set_a`` < ``set_b`` and their intersection size, ``shared``.

    Two sets and two common items form a 4-cycle in the bipartite membership graph. Each cycle is found
    from its highest-degree vertex, by walking two hops through lower-degree vertices only (Chiba and
    Nishizeki, "Arboricity and subgraph listing algorithms", 1985). A huge set or a very frequent item is
    then only ever a start vertex, which avoids enumerating all pairs of its neighbours.
    """

    def build_vertices(column: str) -> DataFrame:
        degrees = (
            members.groupBy(column)
            .agg(F.count("*").alias("degree"))
            .where("degree > 1")
        )
        vertex = F.struct(
            "degree",
            F.lit(column == "set").alias("is_set"),
            F.col(column).alias("name"),
        )
        return degrees.select(column, vertex.alias(f"{column}_corner"))

    edges = materialize(
        skew_join(
            skew_join(members, build_vertices("item"), "item"),
            build_vertices("set"),
            "set",
        ).drop("set", "item")
    )
    symmetric_edges = edges.select("set_corner", "item_corner").union(
        edges.select("item_corner", "set_corner")
    )
    two_hop_paths = materialize(
        skew_join(
            symmetric_edges.toDF("middle", "end"),
            symmetric_edges.toDF("top", "middle").where("middle < top"),
            "middle",
        )
        .where("end < top")
        .selectExpr(
            "top.is_set AS from_set",
            "top.name AS top",
            "middle.name AS middle",
            "end.name AS end",
        )
    )
    endpoint_cols = ["from_set", "top", "end"]
    cycle_paths = materialize(
        skew_join(
            two_hop_paths,
            two_hop_paths.groupBy(endpoint_cols).count().where("count > 1"),
            endpoint_cols,
            "left_semi",
        )
    )

    pairs_from_sets = cycle_paths.where("from_set").selectExpr(
        "least(top, end) AS set_a", "greatest(top, end) AS set_b", "middle AS item"
    )
    # Sets that connect the same two items share both, so every pair of them belongs in the result.
    item_paths = cycle_paths.where("NOT from_set").select("top", "end", "middle")
    pairs_from_items = (
        skew_join(
            item_paths.toDF("top", "end", "set_a"),
            item_paths.toDF("top", "end", "set_b"),
            ["top", "end"],
        )
        .where("set_a < set_b")
        .selectExpr("set_a", "set_b", "explode(array(top, end)) AS item")
    )
    grouped_pairs = pairs_from_sets.union(pairs_from_items).groupBy("set_a", "set_b")
    return grouped_pairs.agg(F.count_distinct("item").alias("shared"))
