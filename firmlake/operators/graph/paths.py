"""Multi-source shortest paths."""

import heapq
from collections import defaultdict
from collections.abc import Callable
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.graph.tiles import TiledEdges, build_tile_filter, tiled
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import is_broadcastable, shuffle_join
from firmlake.tasks import register_pickle_by_value
from firmlake.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    drop_scratch_tables,
)

register_pickle_by_value(__name__)

# Needing this many passes indicates long chains, so the search adds several levels of shortcuts before continuing.
PLAIN_PASSES = 12
_SHORTCUT_LEVELS = 8

# Number of per-pass result tables to accumulate before compacting them into one.
_UNFOLDED_PASSES = 8

# Approximate limit on the edges a task relaxes beyond the first hop. The next pass resumes where it stopped.
_STEPS_PER_TILE = 1_000_000

# If a frontier node has more sources than this, its tile is expanded with a splittable join instead.
_SOURCES_PER_NODE = 8

# Broadcasts accumulate across passes, so only frontiers up to this size are broadcast, and never the edges.
BROADCAST_FRONTIER_BYTES = 128 << 10


def nearest_source(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each reachable ``node``.

    ``edges`` has ``src``, ``dst`` and a non-negative ``length``. ``seeds`` has the ``node`` at which
    each ``source`` starts. Ties go to the smallest source.
    """
    return _find_shortest_paths(edges, seeds, keys=["node"])


def distances_from_sources(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Like :func:`nearest_source`, but with a row for every source that reaches the node."""
    return _find_shortest_paths(edges, seeds, keys=["node", "source"])


def _find_shortest_paths(
    edges: DataFrame, seeds: DataFrame, keys: list[str]
) -> DataFrame:
    """Relax edges from the frontier in repeated passes until no path improves."""
    edges = core = materialize(edges.select("src", "dst", "length"))
    frontier, improved_count = materialize_counted(
        seeds.selectExpr("node", "source", "0 AS distance")
    )
    known_paths, levels = [frontier], count()
    while improved_count:
        with tiled(edges) as tiles:
            for _ in count() if core is None else range(PLAIN_PASSES):
                frontier, improved_count = _filter_improved_paths(
                    _expand_frontier(frontier, tiles, per_source="source" in keys),
                    known_paths,
                    keys,
                )
                if not improved_count:
                    return _best(union_by_name(*known_paths), keys)
                if len(known_paths) >= _UNFOLDED_PASSES:
                    known_paths, stale_tables = [
                        materialize(_best(union_by_name(*known_paths), keys))
                    ], known_paths
                    drop_scratch_tables(*stale_tables)
                known_paths.append(frontier)
        for level in islice(levels, _SHORTCUT_LEVELS):
            if (
                core := _contract_low_degree_nodes(
                    core.select(edges.columns), seed=level
                )
            ) is None:
                break
            edges = union_by_name(
                edges, core.where("is_shortcut").select(edges.columns)
            )
    return frontier


def _filter_improved_paths(
    paths: DataFrame, known_paths: list[DataFrame], keys: list[str]
) -> tuple[DataFrame, int]:
    """Return the paths that improve on ``known_paths``, and their count. Only affected nodes are reaggregated."""
    candidates = materialize(_best(paths, keys))
    existing = _choose_join_strategy(candidates)(
        union_by_name(*known_paths),
        candidates.select("node").distinct(),
        "node",
        "left_semi",
    )
    combined = union_by_name(
        existing.selectExpr("*", "false AS is_new"),
        candidates.selectExpr("*", "true AS is_new"),
    )
    result = materialize_counted(_best(combined, keys).where("is_new").drop("is_new"))
    drop_scratch_tables(candidates)
    return result


def _choose_join_strategy(frontier: DataFrame) -> Callable[..., DataFrame]:
    """Choose a broadcast or shuffle join between a large table and rows derived from a materialized frontier."""
    if is_broadcastable(frontier, BROADCAST_FRONTIER_BYTES):
        return lambda left, right, on, how: left.join(F.broadcast(right), on, how)
    return shuffle_join


def _expand_frontier(
    frontier: DataFrame, tiles: TiledEdges, per_source: bool
) -> DataFrame:
    """Expand the frontier by one hop, and continue the search locally within each non-skewed tile.

    Only the frontier is shuffled, and only the tiles that it touches are read.
    """
    starts = tiles.route(frontier.withColumnRenamed("node", "src"))
    # Collects only one row per tile to the driver.
    tile_loads = (
        starts.groupBy("tile", "src").count().groupBy("tile").max("count").collect()
    )
    expansions = []
    if normal_tiles := [
        tile for tile, max_sources in tile_loads if max_sources <= _SOURCES_PER_NODE
    ]:
        normal_starts = (
            starts
            if len(normal_tiles) == len(tile_loads)
            else starts.where(build_tile_filter(normal_tiles))
        )
        cogrouped = normal_starts.groupBy("tile").cogroup(
            tiles.edges_in(normal_tiles).groupBy("tile")
        )
        schema = "distance int, source string, node string"
        expansions.append(
            cogrouped.applyInArrow(
                lambda tile_starts, edges: _run_tile_dijkstra(
                    tile_starts, edges, per_source
                ),
                schema,
            )
        )
    if hot_tiles := [
        tile for tile, max_sources in tile_loads if max_sources > _SOURCES_PER_NODE
    ]:
        next_hops = _choose_join_strategy(frontier)(
            tiles.edges_in(hot_tiles),
            starts.where(build_tile_filter(hot_tiles)),
            ["tile", "src"],
            "inner",
        )
        expansions.append(
            next_hops.selectExpr(
                "dst AS node", "source", "distance + length AS distance"
            )
        )
    return union_by_name(*expansions)


def _run_tile_dijkstra(starts: pa.Table, edges: pa.Table, per_source: bool) -> pa.Table:
    """Run Dijkstra's algorithm within a tile, from frontier nodes with a known ``source`` and ``distance``."""
    adjacency = defaultdict(list)
    for src, dst, length in zip(
        *edges.select(["src", "dst", "length"]).to_pydict().values()
    ):
        adjacency[src].append((dst, length))
    start_rows = zip(*starts.select(["src", "source", "distance"]).to_pydict().values())
    queue = sorted(
        (start_distance + length, source, dst)
        for src, source, start_distance in start_rows
        for dst, length in adjacency[src]
    )
    best_paths, steps = {}, 0
    while queue:
        distance, source, node = path = heapq.heappop(queue)
        key = (node, source) if per_source else node
        if key not in best_paths:
            best_paths[key] = path
            for dst, length in adjacency[node] if steps < _STEPS_PER_TILE else ():
                heapq.heappush(queue, (distance + length, source, dst))
                steps += 1
    row_type = pa.struct(
        {"distance": pa.int32(), "source": pa.string(), "node": pa.string()}
    )
    return pa.Table.from_struct_array(pa.array(best_paths.values(), row_type))


def _best(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Return the shortest path per key. Ties go to the smallest source, then to the existing path."""
    order_cols = [
        column
        for column in ("distance", "source", "is_new")
        if column in paths.columns and column not in keys
    ]
    return (
        paths.groupBy(keys)
        .agg(F.min(F.struct(*order_cols)).alias("best"))
        .selectExpr(*keys, "best.*")
    )


def _contract_low_degree_nodes(core: DataFrame, seed: int) -> DataFrame | None:
    """Contract an independent set of low-degree nodes, linking their neighbours with shortcut edges.

    Returns the remaining core with new edges marked ``is_shortcut``, or None if no node is contracted.
    Each call shortens every chain by about a third, so the number of search passes is logarithmic in
    chain length, as in contraction hierarchies (Geisberger et al., 2008).
    """
    contracted_nodes, any_contracted = materialize_with_metrics(
        core.selectExpr(
            "stack(2, src, dst, 0, 1, dst, src, 1, 0) AS (src, neighbour, arriving, leaving)"
        )
        .groupBy("src")
        .agg(
            F.expr(
                "least(sum(arriving), sum(leaving)) <= 1 OR count(*) <= 6 AS is_thin"
            ),
            F.expr(f"min(xxhash64({seed}, neighbour)) AS lowest_neighbour"),
        )
        .where(f"is_thin AND xxhash64({seed}, src) < lowest_neighbour")
        .select("src"),
        "count(*) > 0",
    )
    if not any_contracted:
        return None
    incoming_edges = shuffle_join(
        core, contracted_nodes.toDF("dst"), "dst", "left_semi"
    )
    shortcuts = (
        shuffle_join(
            incoming_edges.selectExpr(
                "src AS origin", "dst AS src", "length AS before"
            ),
            core,
            "src",
        )
        .where("origin <> dst")
        .selectExpr(
            "origin AS src", "dst", "before + length AS length", "true AS is_shortcut"
        )
    )
    remaining_edges = shuffle_join(
        shuffle_join(core, contracted_nodes, "src", "left_anti"),
        contracted_nodes.toDF("dst"),
        "dst",
        "left_anti",
    )
    grouped_edges = union_by_name(remaining_edges, shortcuts).groupBy("src", "dst")
    return materialize(
        grouped_edges.agg(
            F.min("length").alias("length"),
            F.bool_or("is_shortcut").alias("is_shortcut"),
        )
    )
