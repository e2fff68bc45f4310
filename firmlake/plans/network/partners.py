"""Partner portfolios, company interlocks and foreign participation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import parse_registry_date
from firmlake.functions.registry import FOREIGN_PARTNER, is_active, is_partner_kind
from firmlake.operators.joins import lookup_join, skew_join
from firmlake.operators.overlaps import sets_sharing_two_items, union_sizes
from firmlake.plans.network.ties import (
    get_linking_person_edges,
    get_person_partners,
    get_person_company_edges,
)
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.lookups import read_code_labels
from firmlake.sources.schemas import COMPANY_KEY
from firmlake.workspace import materialize


def partner_portfolios(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count each person's companies, the states those companies are active in, and their co-partners."""
    identity_cols = ["person", "nome_socio", "cnpj_cpf_socio"]
    person_companies = materialize(
        get_person_partners(read_table(spark, lake, "socios"))
        .groupBy(*identity_cols, *COMPANY_KEY)
        .agg(F.min(parse_registry_date("dt_entrada_sociedade")).alias("joined"))
    )
    active_states = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active())
        .groupBy(COMPANY_KEY)
        .agg(F.collect_set("uf").alias("active_in"))
    )
    portfolios = (
        skew_join(person_companies, active_states, COMPANY_KEY, "left")
        .selectExpr(
            "*",
            "active_in IS NOT NULL AS is_active",
            "posexplode_outer(active_in) AS (place, uf)",
        )
        .groupBy(identity_cols)
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS companies"),
            F.expr(
                "count_if(coalesce(place, 0) = 0 AND is_active) AS active_companies"
            ),
            F.expr("size(collect_set(uf)) AS states"),
            F.expr("min(joined) AS first_joined"),
        )
    )
    partner_counts = union_sizes(
        picks=person_companies.selectExpr("person AS owner", "cnpj_basico AS set"),
        members=person_companies.selectExpr("cnpj_basico AS set", "person AS item"),
    )
    return portfolios.join(
        partner_counts.withColumnRenamed("owner", "person"), "person"
    ).selectExpr(
        "nome_socio",
        "cnpj_cpf_socio",
        "companies",
        "active_companies",
        "bigint(states) AS states",
        "items - 1 AS co_partners",
        "first_joined",
    )


def interlocked_companies(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find all pairs of companies with two or more people in common, a sign of common control.

    ``overlap`` is the Jaccard similarity of the two companies' sets of individual partners.
    """
    partners = read_table(spark, lake, "socios")
    person_edges = materialize(get_linking_person_edges(partners))
    pairs = sets_sharing_two_items(person_edges.toDF("item", "set"))
    candidates = (
        person_edges.groupBy(F.col("company").alias("cnpj_basico"))
        .count()
        .where("count > 1")
    )
    partner_counts = (
        get_person_company_edges(
            skew_join(partners, candidates, COMPANY_KEY, "left_semi")
        )
        .groupBy("company")
        .count()
    )
    for side in "ab":
        pairs = skew_join(
            pairs, partner_counts.toDF(f"set_{side}", f"size_{side}"), f"set_{side}"
        )
    return pairs.selectExpr(
        "set_a AS company_a",
        "set_b AS company_b",
        "shared",
        "shared / (size_a + size_b - shared) AS overlap",
    )


def foreign_partner_countries(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count companies, wholly foreign-owned companies and active establishments per foreign partner country."""
    partners = read_table(spark, lake, "socios")
    is_foreign = is_partner_kind(FOREIGN_PARTNER).eqNullSafe(True)
    company_countries = materialize(
        partners.where(is_foreign).select(*COMPANY_KEY, "cod_pais").distinct()
    )

    # Few companies have foreign partners, so filter the large tables with a semi join before aggregating.
    ownership = (
        skew_join(partners, company_countries, COMPANY_KEY, "left_semi")
        .groupBy(COMPANY_KEY)
        .agg(F.bool_and(is_foreign).alias("is_wholly_foreign"))
    )
    establishment_counts = (
        skew_join(
            read_table(spark, lake, "estabelecimentos").where(is_active()),
            company_countries,
            COMPANY_KEY,
            "left_semi",
        )
        .groupBy(COMPANY_KEY)
        .agg(F.count_distinct("cnpj_ordem").alias("active"))
    )
    country_stats = (
        company_countries.join(ownership, COMPANY_KEY)
        .join(establishment_counts, COMPANY_KEY, "left")
        .groupBy("cod_pais")
        .agg(
            F.expr("count(*) AS companies"),
            F.expr("count_if(is_wholly_foreign) AS wholly_foreign"),
            F.expr("coalesce(sum(active), 0) AS active_establishments"),
        )
    )
    return lookup_join(
        country_stats,
        read_code_labels(spark, lake, "pais", "cod_pais", "country"),
        "cod_pais",
    ).select(
        "cod_pais", "country", "companies", "wholly_foreign", "active_establishments"
    )
