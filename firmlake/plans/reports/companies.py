"""Reports that list individual businesses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import (
    capital_amount,
    email_address,
    is_active,
    opening_date,
    phone_number,
)
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import skew_join
from firmlake.operators.ordered import OrderedGroups
from firmlake.plans.fact.size_classes import distinct_classes
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import COMPANY_KEY, ESTABLISHMENT_KEY

# The observed size classes that count as small businesses.
SMALL_BUSINESS_CLASSES = ["MEI", "Micro", "Pequena"]


def company_summary(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Aggregate the registry to one row per company, with its locations, first opening, capital and partners.

    Values that need a distinct count are unpivoted into ``kind`` and ``item`` rows. These are deduplicated
    first, which spreads a skewed company key across partitions, and then counted, all without a join.
    """
    establishment_items = (
        read_table(spark, lake, "estabelecimentos")
        .select(
            *ESTABLISHMENT_KEY,
            "municipio",
            "uf",
            is_active().alias("is_active"),
            opening_date().alias("opened"),
        )
        .unpivot(
            [*COMPANY_KEY, "is_active", "opened"],
            ["cnpj_ordem", "municipio", "uf"],
            "kind",
            "item",
        )
        .where("kind = 'cnpj_ordem' OR (is_active AND item IS NOT NULL)")
    )
    company_items = read_table(spark, lake, "empresas").select(
        *COMPANY_KEY, F.lit("company").alias("kind"), capital_amount().alias("capital")
    )
    partner_items = read_table(spark, lake, "socios").selectExpr(
        *COMPANY_KEY,
        "'partner' AS kind",
        "nome_socio AS item",
        "cnpj_cpf_socio AS document",
    )
    return (
        union_by_name(establishment_items, company_items, partner_items)
        .groupBy(*COMPANY_KEY, "kind", "item", "document")
        .agg(
            F.expr("bool_or(is_active) AS is_active"),
            F.expr("min(opened) AS opened"),
            F.expr("max(capital) AS capital"),
        )
        .groupBy(COMPANY_KEY)
        .agg(
            F.expr("count_if(kind = 'cnpj_ordem') AS establishments"),
            F.expr("count_if(kind = 'cnpj_ordem' AND is_active) AS active"),
            F.expr("count_if(kind = 'municipio') AS municipalities"),
            F.expr("sort_array(collect_list(IF(kind = 'uf', item, NULL))) AS states"),
            F.expr("min(opened) AS first_opened"),
            F.expr("max(capital) AS capital"),
            F.expr("count_if(kind = 'partner') AS partners"),
            F.expr("bool_or(kind <> 'partner') AS is_registered"),
        )
        .where("is_registered")
        .drop("is_registered")
    )


def prospect_list(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """List active small businesses with an e-mail or phone, ranked newest first within each municipality."""
    small_companies = distinct_classes(spark, lake, "nm_porte_obs").where(
        F.col("nm_porte_obs").isin(SMALL_BUSINESS_CLASSES)
    )
    contacts = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active())
        .select(
            "municipio",
            *ESTABLISHMENT_KEY,
            opening_date().alias("opened"),
            email_address().alias("email"),
            phone_number(1).alias("phone"),
        )
        .where("email IS NOT NULL OR phone IS NOT NULL")
    )
    prospects = skew_join(
        contacts, small_companies, COMPANY_KEY, "left_semi"
    ).distinct()
    sort_order = [
        F.desc_nulls_last("opened"),
        *map(F.asc_nulls_last, [*ESTABLISHMENT_KEY, "email", "phone"]),
    ]
    ranked = (
        OrderedGroups.of(prospects, ["municipio"], sort_order)
        .with_position("position")
        .rows()
    )
    return ranked.select(
        "municipio", "position", *ESTABLISHMENT_KEY, "opened", "email", "phone"
    )
