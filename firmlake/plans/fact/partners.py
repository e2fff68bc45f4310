"""Aggregate partners into one row per company.

Lists are sorted for deterministic output and are never truncated. Values are deduplicated before the
shuffle, so a task never collects more for a company than its result row holds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.grouping import collect_sorted_set
from firmlake.sources.lake import LakeOrPath, read_table

# Maps each list column to its source column in the partners table.
PARTNER_LISTS = {
    "nome_socios": "nome_socio",
    "cnpj_cpf_socios": "cnpj_cpf_socio",
    "cod_identificador_socios": "cod_identificador_socio",
}
LIST_SEPARATOR = ","


def partner_lists(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Aggregate each company's partners into comma-separated lists of names, documents and partner types.

    The three lists are independent sets, so their entries don't align by position; ``partner_records`` keeps
    each partner's fields together. The result is also registered as the temp view ``partner_lists``.
    """
    lists_df = format_partner_lists(
        aggregate_partner_sets(read_table(spark, lake, "socios"))
    )
    lists_df.createOrReplaceTempView("partner_lists")
    return lists_df


def partner_records(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Return each company's partners as per-field arrays and as an array of (name, document, kind) structs."""
    partner_struct = F.expr(
        "struct(nome_socio AS name, cnpj_cpf_socio AS document, cod_identificador_socio AS kind)"
    )
    companies_df = (
        read_table(spark, lake, "socios")
        .groupBy("cnpj_basico")
        .agg(collect_sorted_set(partner_struct).alias("partners"))
    )
    array_cols = (
        F.sort_array(F.array_compact(F.array_distinct(f"partners.{field}"))).alias(
            f"{field}s"
        )
        for field in ("name", "document", "kind")
    )
    return companies_df.select(
        "cnpj_basico",
        *array_cols,
        "partners",
        F.size("partners").cast("long").alias("partner_count"),
    )


def aggregate_partner_sets(partners_df: DataFrame) -> DataFrame:
    """Return one row per company, with a sorted array of distinct values for each list column."""
    return partners_df.groupBy("cnpj_basico").agg(
        *(
            collect_sorted_set(column).alias(name)
            for name, column in PARTNER_LISTS.items()
        )
    )


def format_partner_lists(sets_df: DataFrame) -> DataFrame:
    """Format the arrays from :func:`aggregate_partner_sets` as delimited strings. Empty arrays become ``''``."""
    return sets_df.select(
        "cnpj_basico",
        *(F.array_join(name, LIST_SEPARATOR).alias(name) for name in PARTNER_LISTS),
    )
