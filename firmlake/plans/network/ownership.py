"""Analysis of the corporate ownership graph."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.graph.pagerank import pagerank
from firmlake.operators.graph.paths import distances_from_sources
from firmlake.operators.graph.rings import find_cyclic_components
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import shuffle_join
from firmlake.plans.network.ties import get_ownership_edges, count_ownership_degrees
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.workspace import materialize


def ultimate_owners(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Trace each owned company to its root owners, the companies with no corporate owner.

    Returns one row per owned company and ``top_owner``, with the shortest path length as ``depth``. A company
    whose ownership chains all end in cycles gets a single row with nulls in both columns.
    """
    ownership_edges = _read_ownership_edges(spark, lake)
    owned_companies = ownership_edges.select("company").distinct()
    roots = shuffle_join(
        ownership_edges.selectExpr("owner AS company").distinct(),
        owned_companies,
        "company",
        "left_anti",
    )
    distances = distances_from_sources(
        edges=ownership_edges.selectExpr(
            "owner AS src", "company AS dst", "1 AS length"
        ),
        seeds=roots.selectExpr("company AS node", "company AS source"),
    )
    reachable = distances.where("distance > 0").selectExpr(
        "node AS company", "source AS top_owner", "distance AS depth"
    )
    unreachable = shuffle_join(
        owned_companies, reachable.select("company").distinct(), "company", "left_anti"
    )
    return union_by_name(reachable, unreachable).withColumnRenamed(
        "company", "cnpj_basico"
    )


def ownership_cycles(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find companies that own themselves, directly or indirectly, grouped by strongly connected component."""
    ownership_edges = get_ownership_edges(read_table(spark, lake, "socios"))
    self_loops = ownership_edges.where("owner = company").selectExpr(
        "company AS node", "true AS owns_itself"
    )
    return (
        find_cyclic_components(ownership_edges.toDF("src", "dst"))
        .join(self_loops, "node", "left")
        .selectExpr(
            "node AS cnpj_basico",
            "ring AS ring_id",
            "size AS ring_size",
            "owns_itself IS NOT NULL AS owns_itself",
        )
    )


def ownership_influence(
    spark: SparkSession,
    lake: LakeOrPath,
    damping: float = 0.85,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Score companies by how much of the ownership network they hold, directly and indirectly.

    Uses PageRank, with each company distributing its score equally among its owners.
    """
    ownership_edges = _read_ownership_edges(spark, lake)
    scores = pagerank(
        ownership_edges.selectExpr("company AS src", "owner AS dst"), damping, tolerance
    )
    return count_ownership_degrees(ownership_edges).join(
        scores.withColumnRenamed("node", "cnpj_basico"), "cnpj_basico"
    )


def _read_ownership_edges(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    return materialize(
        get_ownership_edges(read_table(spark, lake, "socios")).where("owner <> company")
    )
