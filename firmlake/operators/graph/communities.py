"""Community detection for nodes connected by shared group membership."""

import heapq
import math
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.graph.components import canonicalize_cluster_labels
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import shuffle_join
from firmlake.tasks import register_pickle_by_value
from firmlake.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    drop_scratch_tables,
)

register_pickle_by_value(__name__)

# Weights are fixed-point integers with this scale, so that sums don't depend on evaluation order.
_WEIGHT_SCALE = 10**6

# These two limits bound task memory. Edges that a task doesn't receive are deferred to the next iteration.
TIES_PER_BLOCK = 200_000
_MAX_EDGES_PER_COMMUNITY = 1000

# In a large group, candidate pairs are generated within random buckets of about this many communities.
_ASSIGNMENT_GROUP_SIZE = 16


def detect_communities(
    nodes: DataFrame, groups: DataFrame, density: float
) -> DataFrame:
    """Label each distinct ``node`` with its ``community`` (identified by its minimum node) and the community ``size``.

    ``groups`` has distinct (``circle``, ``node``) rows, where ``circle`` is the group id. Two nodes in a group of
    ``n`` share an edge of weight ``1 / (n - 1)``. The objective is the total intra-community edge weight, minus
    ``density`` for every intra-community pair (Traag et al., 2011). Merging two communities improves it if and only
    if their average edge weight, summed over all their groups, exceeds ``density``. The most strongly connected ones
    merge first, as in average-linkage clustering (Dhulipala et al., "TeraHAC", 2023), and iteration stops when no
    merge would improve the objective.

    A merged community is never connected more strongly than both of its parts. So a community with no improving merge
    will never have one, and is pruned from all later iterations.
    """
    groups = materialize(groups)
    group_sizes = groups.groupBy("circle").count().where("count > 1")
    members = shuffle_join(
        groups,
        group_sizes.selectExpr("circle", f"{_WEIGHT_SCALE}L DIV (count - 1) AS weight"),
        "circle",
    )
    threshold = density * _WEIGHT_SCALE
    exact = False
    merges = []
    memberships, max_large_groups = _store_memberships(
        members.selectExpr(
            "circle", "weight", "node AS unit", "1L AS size", "1L AS seats"
        ),
        threshold,
    )
    for iteration in count():
        edges = _ties(
            memberships, max_large_groups, threshold, seed=iteration, exact=exact
        )
        candidates, num_candidates = materialize_counted(
            _rank_merge_candidates(edges, threshold)
        )
        if num_candidates:
            merges.append(
                _compute_merges(
                    candidates,
                    threshold,
                    blocks=math.ceil(num_candidates / TIES_PER_BLOCK),
                )
            )
            # Only an exact iteration can prove that a community in several large groups has no improving merge.
            is_active = (
                "target IS NOT NULL" if exact else "target IS NOT NULL OR wide > 1"
            )
            active = shuffle_join(memberships, merges[-1], "unit", "left").where(
                is_active
            )
            members = active.withColumns(
                {
                    "unit": F.coalesce("target", "unit"),
                    "size": F.coalesce("target_size", "size"),
                }
            )
        elif max_large_groups > 1 and not exact:
            members = memberships.where("wide > 1")
            exact = True
        else:
            drop_scratch_tables(candidates, memberships)
            return _assign_community_labels(nodes, merges)
        previous, (memberships, max_large_groups) = memberships, _store_memberships(
            members, threshold
        )
        drop_scratch_tables(candidates, previous)


def _store_memberships(members: DataFrame, least: float) -> tuple[DataFrame, int]:
    """Materialize each community's member count per group (``seats``) and its number of large groups (``wide``).

    A group is large if its weight is at most the merge threshold ``least``. Also return the maximum of ``wide``.
    """
    by_group = (
        members.dropna(subset="unit")
        .repartition("unit")
        .groupBy("unit", "size", "circle", "weight")
    )
    num_large_groups = F.count_if(F.col("weight") <= least).over(
        Window.partitionBy("unit")
    )
    memberships = by_group.agg(F.sum("seats").alias("seats")).withColumn(
        "wide", num_large_groups
    )
    return materialize_with_metrics(memberships, "coalesce(max(wide), 0)")


def _assign_community_labels(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Compose the merge mappings of all iterations, from the last and smallest, and label the final communities."""
    if not merges:
        return nodes.selectExpr("node", "node AS community", "1L AS size")
    final, *earlier = (
        merged.where("unit <> target").select("unit", "target")
        for merged in reversed(merges)
    )
    for mapping in earlier:
        resolved = shuffle_join(
            mapping, final.toDF("target", "later"), "target", "left"
        )
        final = materialize(
            union_by_name(
                final, resolved.selectExpr("unit", "coalesce(later, target) AS target")
            )
        )
    members = final.union(
        final.select("target").distinct().select("target", "target")
    ).toDF("node", "unit")
    return shuffle_join(
        nodes, canonicalize_cluster_labels(members, "unit", "community"), "node", "left"
    ).selectExpr(
        "node", "coalesce(community, node) AS community", "coalesce(size, 1) AS size"
    )


def _ties(
    held: DataFrame, widest: int, least: float, seed: int, exact: bool
) -> DataFrame:
    """Return the edge weight (``tie``) per shared group for each candidate community pair (``unit``, ``other``).

    ``held`` is the membership table and ``widest`` is the maximum number of large groups per community. All pairs
    are generated within a small group, which has at most ``1 / density`` members.
    """
    small_groups = held.where(F.col("weight") > least)
    left = small_groups.select("circle", "weight", "unit", "size", "seats")
    right = left.toDF("circle", "weight", "other", "other_size", "other_seats")
    pairs = left.join(right.hint("merge"), ["circle", "weight"]).where("unit <> other")
    edges = pairs.selectExpr(
        "unit", "size", "other", "other_size", "weight * seats * other_seats AS tie"
    )
    if not widest:
        return edges
    symmetric_edges = _large_group_edges(held, widest, least, seed, exact).selectExpr(
        "stack(2, a, b, b, a) AS (own, other)", "tie"
    )
    return edges.union(
        symmetric_edges.select(
            "own.unit", "own.size", "other.unit", "other.size", "tie"
        )
    )


def _large_group_edges(
    held: DataFrame, widest: int, least: float, seed: int, exact: bool
) -> DataFrame:
    """Return the edge weight (``tie``) per shared large group for candidate pairs (``a``, ``b``) from any group.

    One large group has too little weight to cause a merge, so it only pairs communities that are in several: each
    with the group's leader and with the others in its hash bucket. This shrinks large groups cheaply. An ``exact``
    iteration generates every pair whose merge could improve the objective.
    """
    # Order each pair so that the community in fewer large groups comes first.
    held = held.where("wide > 0").withColumn("side", F.struct("wide", "unit", "size"))
    small_groups = held.where(F.col("weight") > least)
    large_groups = held.where(F.col("weight") <= least)

    def generate_pairs(df: DataFrame, *join_keys: str) -> DataFrame:
        left, right = (df.selectExpr(*join_keys, f"side AS {alias}") for alias in "ab")
        return (
            left.join(right.hint("merge"), list(join_keys))
            .where("a < b")
            .select("a", "b")
        )

    eligible = large_groups.where("wide > 1")
    pair_dfs = [generate_pairs(small_groups, "circle")]
    if exact:
        pair_dfs.append(
            generate_pairs(_prefix_filter_groups(eligible, least), "circle")
        )
    elif widest > 1:
        group_stats = eligible.groupBy("circle").agg(
            F.expr(f"max_by(side, struct(seats, xxhash64({seed}, unit))) AS leader"),
            F.expr(f"ceil(count(*) / {_ASSIGNMENT_GROUP_SIZE}) AS hands"),
        )
        bucket_expr = f"pmod(xxhash64({seed}, unit), hands) AS hand"
        bucketed = shuffle_join(eligible, group_stats, "circle").selectExpr(
            "*", bucket_expr
        )
        leader_pairs = bucketed.where("side <> leader").selectExpr(
            "least(side, leader) AS a", "greatest(side, leader) AS b"
        )
        pair_dfs += [generate_pairs(bucketed, "circle", "hand"), leader_pairs]
    group_weights = large_groups.selectExpr(
        "side AS a", "circle", "weight * seats AS pull"
    )
    a_groups = shuffle_join(union_by_name(*pair_dfs).distinct(), group_weights, "a")
    shared_groups = shuffle_join(
        a_groups,
        large_groups.selectExpr("side AS b", "circle", "seats"),
        ["b", "circle"],
    )
    return shared_groups.selectExpr("a", "b", "pull * seats AS tie")


def _prefix_filter_groups(large_groups: DataFrame, least: float) -> DataFrame:
    """Drop each community's lowest-weight groups whose combined weight can't exceed the merge threshold ``least``.

    All communities order groups the same way, so both sides of an improving merge keep their highest-weight shared
    group. A nominee's very large group is dropped first, which avoids pairing up its members.
    """
    weight_window = Window.partitionBy("unit").orderBy("weight", "circle")
    cumulative_weight = F.sum(F.col("weight") * F.col("seats")).over(
        weight_window
    ) / F.col("size")
    return large_groups.withColumn("reach", cumulative_weight).where(
        F.col("reach") > least
    )


def _rank_merge_candidates(edges: DataFrame, least: float) -> DataFrame:
    """Sum edge weights by pair, and ``rank`` each community's pairs by average weight (``strength``).

    Communities with no pair above the merge threshold ``least`` are dropped.
    """
    by_pair = edges.repartition("unit").groupBy("unit", "size", "other", "other_size")
    pair_weights = by_pair.agg(F.sum("tie").alias("tie")).selectExpr(
        "*", "tie / (size * other_size) AS strength"
    )
    rank_window = Window.partitionBy("unit").orderBy(F.desc("strength"), "other")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = pair_weights.select(
        "*",
        F.row_number().over(rank_window).alias("rank"),
        F.least(F.count("*").over(full_window), F.lit(_MAX_EDGES_PER_COMMUNITY)).alias(
            "listed"
        ),
        F.max("strength").over(full_window).alias("best"),
    )
    return ranked.where(
        (F.col("best") > least) & (F.col("rank") <= _MAX_EDGES_PER_COMMUNITY)
    ).drop("best")


def _compute_merges(candidates: DataFrame, least: float, blocks: int) -> DataFrame:
    """Partition communities into blocks, merge within each block, and materialize each ``unit``'s ``target``."""
    edges = candidates.select("unit", "size", "other", "other_size", "tie")
    partitioned = (
        shuffle_join(edges, _assign_blocks(candidates, blocks), "unit")
        if blocks > 1
        else edges.withColumn("block", F.lit(0))
    )
    schema = "unit string, target string, target_size long"
    return materialize(
        partitioned.groupBy("block").applyInArrow(
            lambda block: _merge_block(block, least), schema
        )
    )


def _assign_blocks(candidates: DataFrame, blocks: int) -> DataFrame:
    """Assign each ``unit`` a ``block``, co-locating mutual nearest neighbours with the communities close to them.

    A hub's neighbours are split into chunks, strongest first, so only a bounded number land in its block.
    """
    anchors = candidates.where("rank = 1").selectExpr(
        "unit", "other", "strength", "listed", "other AS home"
    )
    for anchor_expr in ("least(home, next)", "next"):
        next_hops = anchors.selectExpr("unit AS home", "home AS next")
        anchors = (
            shuffle_join(anchors, next_hops, "home")
            .withColumn("home", F.expr(anchor_expr))
            .drop("next")
        )
    # Mutual nearest neighbours are peers in this window ordering, so they get the same running total.
    pair_key = F.least("unit", "other"), F.greatest("unit", "other")
    strength_window = Window.partitionBy("home").orderBy(F.desc("strength"), *pair_key)
    chunk_id = F.floor(F.sum("listed").over(strength_window) / TIES_PER_BLOCK)
    return anchors.select(
        "unit", F.pmod(F.xxhash64("home", chunk_id), F.lit(blocks)).alias("block")
    )


def _merge_block(block: pa.Table, least: float) -> pa.Table:
    """Greedily merge the communities in a block, strongest edge first.

    A community is deferred if its best merge candidate is outside the block or has itself been deferred.
    """
    adjacency, sizes = defaultdict(dict), {}
    columns = (
        block[name].to_pylist()
        for name in ("unit", "size", "other", "other_size", "tie")
    )
    for unit, sizes[unit], other, sizes[other], weight in zip(*columns):
        adjacency[unit][other] = adjacency[other][unit] = weight
    members = {unit: [unit] for unit in block["unit"].unique().to_pylist()}
    mergeable = set(members)

    def heap_entry(a: str, b: str) -> tuple[float, str, str]:
        return -adjacency[a][b] / (sizes[a] * sizes[b]), min(a, b), max(a, b)

    heap = sorted(
        {
            entry
            for unit in mergeable
            for other in adjacency[unit]
            if -(entry := heap_entry(unit, other))[0] > least
        }
    )
    while heap:
        _, low_id, high_id = best = heapq.heappop(heap)
        if high_id not in adjacency[low_id] or best != heap_entry(low_id, high_id):
            continue
        if not mergeable.issuperset((low_id, high_id)):
            mergeable -= {low_id, high_id}
            continue
        # Ties go to the lower id, so keep the higher one: a merged community must never outrank both of its parts.
        members[high_id] += members.pop(low_id)
        sizes[high_id] += sizes[low_id]
        for other, weight in adjacency.pop(low_id).items():
            del adjacency[other][low_id]
            if other != high_id:
                adjacency[high_id][other] = adjacency[other][high_id] = (
                    adjacency[high_id].get(other, 0) + weight
                )
        for other in adjacency[high_id]:
            if -(entry := heap_entry(high_id, other))[0] > least:
                heapq.heappush(heap, entry)
    assignments = [
        (unit, target, sizes[target])
        for target, units in members.items()
        for unit in units
    ]
    row_type = pa.struct(
        {"unit": pa.string(), "target": pa.string(), "target_size": pa.int64()}
    )
    return pa.Table.from_struct_array(pa.array(assignments, row_type))
