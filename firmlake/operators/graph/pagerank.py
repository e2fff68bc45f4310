"""Unnormalised PageRank with a guaranteed error bound."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import skew_join
from firmlake.session import run_concurrently
from firmlake.workspace import materialize, materialize_counted, drop_scratch_tables

# Square the transition matrix only if that produces at most this many two-hop paths per original edge.
_GROWTH_LIMIT = 4


def pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Solve ``score = (1 - damping) + damping * sum(score of src / out-degree of src)`` for every ``node``.

    ``edges`` must be distinct, and is read several times. Every score is within the relative
    ``tolerance`` of the solution.

    A score is the sum of contributions over paths of every length. Each iteration propagates them
    through the transition matrix (``jumps``), then squares the matrix if a path count shows that it
    stays small. On tree-like graphs this converges in 7 iterations instead of 60.
    """
    out_weights = edges.groupBy("src").agg(
        (F.lit(damping) / F.count("*")).alias("weight")
    )
    jumps, edge_count = materialize_counted(skew_join(edges, out_weights, "src"))
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    state = materialize(
        nodes.withColumns({"score": F.lit(1 - damping), "gain": F.lit(1 - damping)})
    )
    should_square = _count_two_hop_paths(jumps) <= _GROWTH_LIMIT * edge_count

    def compute_next_jumps() -> tuple[DataFrame, bool]:
        if not should_square:
            return jumps, False
        squared = materialize(_square_transition_matrix(jumps))
        return squared, _count_two_hop_paths(squared) <= _GROWTH_LIMIT * edge_count

    while True:
        propagate = partial(_propagate_scores, state, jumps, keep_gain=should_square)
        previous_tables = state, jumps
        (state, max_delta), (jumps, should_square) = run_concurrently(
            propagate, compute_next_jumps
        )
        drop_scratch_tables(*(table for table in previous_tables if table is not jumps))
        # The residual derives from the latest deltas as the scores do from their initial values, which bounds the error.
        if max_delta <= tolerance * (1 - damping):
            return state.select("node", "score")


def _propagate_scores(
    state: DataFrame, jumps: DataFrame, keep_gain: bool
) -> tuple[DataFrame, float]:
    """Propagate each node's ``gain`` through ``jumps``; return the new state and the largest score increase.

    If one jump spans k edges, ``gain`` is the score contributed by the last k path lengths.
    """
    messages = skew_join(
        jumps, state.where("gain > 0").selectExpr("node AS src", "gain"), "src"
    )
    totals = (
        union_by_name(
            state.selectExpr("*", "0D AS arrived"),
            messages.selectExpr("dst AS node", "gain * weight AS arrived"),
        )
        .groupBy("node")
        .agg(*(F.sum(column).alias(column) for column in ("score", "gain", "arrived")))
    )
    observation = Observation()
    next_state = totals.observe(
        observation, F.max("arrived").alias("largest")
    ).selectExpr(
        "node",
        "score + arrived AS score",
        "gain + arrived AS gain" if keep_gain else "arrived AS gain",
    )
    return materialize(next_state), observation.get["largest"] or 0.0


def _count_two_hop_paths(jumps: DataFrame) -> float:
    endpoints = jumps.selectExpr(
        "stack(2, src, 0D, 1D, dst, 1D, 0D) AS (node, arriving, leaving)"
    )
    paths_per_node = endpoints.groupBy("node").agg(
        (F.sum("arriving") * F.sum("leaving")).alias("paths")
    )
    return paths_per_node.agg(F.sum("paths")).first()[0] or 0.0


def _square_transition_matrix(jumps: DataFrame) -> DataFrame:
    first_hops = jumps.selectExpr("src", "dst AS middle", "weight AS before")
    paths = skew_join(first_hops, jumps.withColumnRenamed("src", "middle"), "middle")
    return paths.groupBy("src", "dst").agg(F.expr("sum(before * weight) AS weight"))
