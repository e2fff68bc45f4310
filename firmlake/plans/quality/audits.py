"""Consistency checks across each company's records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import SOLE_TRADER, is_active, is_head_office
from firmlake.functions.text import matching_labels
from firmlake.operators.grouping import any_row
from firmlake.plans.network.ties import get_ownership_edges, count_ownership_degrees
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import COMPANY_KEY, ESTABLISHMENT_KEY


def headquarters_audit(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find companies with no head office, multiple head offices, or active branches under an inactive one."""
    problem = (
        F.when(F.col("head_offices") == 0, "no_head_office")
        .when(F.col("head_offices") > 1, "several_head_offices")
        .when(
            ~F.col("has_active_head") & (F.col("active_branches") > 0),
            "inactive_head_office",
        )
    )
    return (
        read_table(spark, lake, "estabelecimentos")
        .groupBy(ESTABLISHMENT_KEY)
        .agg(
            any_row(is_head_office()).alias("is_head"),
            any_row(is_active()).alias("is_active"),
        )
        .groupBy(COMPANY_KEY)
        .agg(
            F.expr("count(*) AS establishments"),
            F.expr("count_if(is_head) AS head_offices"),
            F.expr("count_if(is_active AND NOT is_head) AS active_branches"),
            F.expr("bool_or(is_active AND is_head) AS has_active_head"),
        )
        .withColumn("problem", problem)
        .where("problem IS NOT NULL")
        .drop("has_active_head")
    )


def mei_rule_conflicts(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find micro-entrepreneurs (MEI) whose records violate the eligibility rules.

    A micro-entrepreneur is a registered sole trader in the simplified tax regime, without partners and
    with at most one active establishment.
    """
    mei_companies = (
        read_table(spark, lake, "simples")
        .where("opcao_mei = 'S'")
        .groupBy(COMPANY_KEY)
        .agg(F.expr("bool_or(opcao_simples IS DISTINCT FROM 'S') AS outside_regime"))
    )
    legal_forms = (
        read_table(spark, lake, "empresas")
        .groupBy(COMPANY_KEY)
        .agg(any_row(F.col("natureza_juridica") == SOLE_TRADER).alias("is_sole_trader"))
    )
    partner_counts = (
        read_table(spark, lake, "socios")
        .groupBy(COMPANY_KEY)
        .agg(F.count("*").alias("partners"))
    )
    establishment_flags = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active())
        .groupBy(COMPANY_KEY)
        .agg(F.expr("min(cnpj_ordem) <> max(cnpj_ordem) AS has_several"))
    )
    conflict_conditions = {
        "not_in_simples": F.col("outside_regime"),
        "no_company": F.isnull("is_sole_trader"),
        "legal_form": ~F.col("is_sole_trader"),
        "has_partners": F.col("partners") > 0,
        "several_establishments": F.col("has_several"),
    }
    return (
        mei_companies.join(legal_forms, COMPANY_KEY, "left")
        .join(partner_counts, COMPANY_KEY, "left")
        .join(establishment_flags, COMPANY_KEY, "left")
        .select("cnpj_basico", matching_labels(conflict_conditions).alias("conflicts"))
        .where("size(conflicts) > 0")
    )


def simples_ownership_conflicts(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find the companies in the simplified tax regime that own another company or are owned by one.

    The regime is meant for independent small businesses, so either relationship usually makes a company ineligible.
    """
    ownership_edges = get_ownership_edges(read_table(spark, lake, "socios")).where(
        "owner <> company"
    )
    simples_companies = (
        read_table(spark, lake, "simples")
        .where("opcao_simples = 'S'")
        .select(COMPANY_KEY)
        .distinct()
    )
    ownership_degrees = count_ownership_degrees(ownership_edges).selectExpr(
        *COMPANY_KEY, "owners AS corporate_owners", "holdings"
    )
    return ownership_degrees.join(simples_companies, COMPANY_KEY)
