"""Undirected graph analysis of companies linked by ownership or a shared partner.

People are modelled as nodes, so a person with many companies adds one edge per company rather than
one per pair of companies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import (
    UNFIT,
    capital_amount,
    has_status,
    is_active,
    is_head_office,
)
from firmlake.operators.graph.communities import detect_communities
from firmlake.operators.graph.components import symmetrize_edges, connected_components
from firmlake.operators.graph.paths import nearest_source
from firmlake.operators.joins import skew_join
from firmlake.plans.network.ties import get_ownership_edges, get_linking_person_edges
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import COMPANY_KEY


def economic_groups(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Assign companies to economic groups (connected components), identified by their minimum company ID."""
    partners = read_table(spark, lake, "socios")
    ownership_edges = get_ownership_edges(partners)
    person_edges = get_linking_person_edges(partners)
    # Replacing each person with their minimum company ID preserves connectivity.
    shared_partner_edges = skew_join(
        person_edges,
        person_edges.groupBy("person").agg(F.min("company").alias("first")),
        "person",
    )
    edges = ownership_edges.union(shared_partner_edges.select("first", "company")).toDF(
        "src", "dst"
    )
    return connected_components(_get_company_nodes(partners), edges).toDF(
        "cnpj_basico", "group_id", "group_size"
    )


def economic_group_summary(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Aggregate activity, state counts and capital for each economic group of two or more companies.

    Individually small companies may form a large group. Each contributes its maximum declared capital.
    """
    members = economic_groups(spark, lake).where("group_size > 1")
    active_establishments = read_table(spark, lake, "estabelecimentos").where(
        is_active()
    )
    establishment_stats = active_establishments.groupBy(COMPANY_KEY).agg(
        F.count_distinct("cnpj_ordem").alias("active"),
        F.collect_set("uf").alias("active_in"),
    )
    company_capital = (
        read_table(spark, lake, "empresas")
        .groupBy(COMPANY_KEY)
        .agg(F.max(capital_amount()).alias("capital"))
    )
    once_per_company = "FILTER (WHERE coalesce(place, 0) = 0)"
    return (
        members.join(establishment_stats, COMPANY_KEY, "left")
        .join(company_capital, COMPANY_KEY, "left")
        .selectExpr("*", "posexplode_outer(active_in) AS (place, uf)")
        .groupBy("group_id")
        .agg(
            F.expr("max(group_size) AS companies"),
            F.expr(f"count(active) {once_per_company} AS active_companies"),
            F.expr(
                f"coalesce(sum(active) {once_per_company}, 0) AS active_establishments"
            ),
            F.expr("bigint(size(collect_set(uf))) AS states"),
            F.expr(
                f"CAST(sum(capital) {once_per_company} AS DECIMAL(38, 2)) AS capital"
            ),
        )
    )


def partner_communities(
    spark: SparkSession, lake: LakeOrPath, density: float = 0.03
) -> DataFrame:
    """Detect densely connected business communities, each identified by its minimum company ID.

    A person links their companies, and a corporate owner links itself and its holdings. Edge weights
    decrease as more companies are linked. A community must reach the given average ``density``, so a nominee
    in many unrelated firms does not form one, while a large group with many shared partners does.
    """
    partners = read_table(spark, lake, "socios")
    owner_memberships = (
        get_ownership_edges(partners)
        .selectExpr("'c' || owner", "explode(array(owner, company))")
        .distinct()
    )
    memberships = (
        get_linking_person_edges(partners)
        .selectExpr("'p' || person", "company")
        .union(owner_memberships)
        .toDF("circle", "node")
    )
    return detect_communities(_get_company_nodes(partners), memberships, density).toDF(
        "cnpj_basico", "community_id", "community_size"
    )


def distance_to_unfit(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Compute the hop count from each company to the nearest company declared unfit, for due diligence.

    A company is unfit if its head office is. Companies with no path to an unfit company are excluded.
    """
    partners = read_table(spark, lake, "socios")
    # Node IDs are prefixed by type. Ownership edges have length 2 to match a company-person-company path.
    edges = (
        get_ownership_edges(partners)
        .selectExpr("'c' || owner AS src", "'c' || company AS dst", "2 AS length")
        .union(
            get_linking_person_edges(partners).selectExpr(
                "'p' || person", "'c' || company", "1"
            )
        )
    )
    unfit_head_offices = read_table(spark, lake, "estabelecimentos").where(
        is_head_office() & has_status(UNFIT)
    )
    seeds = unfit_head_offices.selectExpr(
        "'c' || cnpj_basico AS node", "cnpj_basico AS source"
    ).distinct()
    return (
        nearest_source(symmetrize_edges(edges), seeds)
        .where("startswith(node, 'c')")
        .selectExpr(
            "substring(node, 2) AS cnpj_basico",
            "int(distance / 2) AS distance",
            "source AS nearest_unfit",
        )
    )


def _get_company_nodes(partners: DataFrame) -> DataFrame:
    """Return one node for each company that has a partner or is a partner itself."""
    return (
        partners.select("cnpj_basico")
        .union(get_ownership_edges(partners).select("owner"))
        .distinct()
        .toDF("node")
    )
