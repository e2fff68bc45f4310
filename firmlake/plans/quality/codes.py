"""Audits of malformed or unmapped codes and their impact on the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.company_size import UNCLASSIFIED, observed_size_class
from firmlake.functions.text import is_digits, matching_labels
from firmlake.operators.joins import lookup_join
from firmlake.plans.fact.size_classes import distinct_classes
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.lookups import read_municipality_names


def unclassified_size_causes(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count companies with no size class by cause and by the class they would get with normalised codes.

    The size rules use exact matching, so ``01`` and ``s`` match no rule. ``recovered_class`` is the class
    after normalising padding and case, or null if the company is still unclassified.
    """
    input_cols = ["natureza_juridica", "porte_da_empresa", "opcao_simples", "opcao_mei"]
    unclassified = distinct_classes(spark, lake, *input_cols, "nm_porte_obs").where(
        F.col("nm_porte_obs") == UNCLASSIFIED
    )
    normalized_cols = {
        name: F.expr(f"nullif(translate(trim({name}), 'sn', 'SN'), '')")
        for name in input_cols
    }
    size_code = normalized_cols["porte_da_empresa"] = F.ltrim(
        F.trim("porte_da_empresa"), F.lit("0")
    )
    cause = (
        F.when(size_code.isNull() | (size_code == ""), "size_not_declared")
        .when(~size_code.isin(*"12345"), "unknown_size_code")
        .when(size_code != F.col("porte_da_empresa"), "padded_size_code")
        .otherwise("unreadable_tax_option")
    )
    return (
        unclassified.withColumns({"cause": cause, **normalized_cols})
        .groupBy(
            "cause",
            F.nullif(observed_size_class(), F.lit(UNCLASSIFIED)).alias(
                "recovered_class"
            ),
        )
        .agg(F.count_distinct("cnpj_basico").alias("companies"))
    )


def municipality_code_audit(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """List municipality codes in use that the manually maintained lookup tables don't resolve, or that span states.

    The output is a work list for the table maintainers. ``usual_uf`` is the code's most frequent state,
    with ties broken alphabetically, and ``other_uf_rows`` counts the rows with a different state.
    """
    code_usage = (
        read_table(spark, lake, "estabelecimentos")
        .groupBy("municipio", "uf")
        .count()
        .groupBy("municipio")
        .agg(
            F.expr("sum(count) AS establishment_rows"),
            F.expr(
                "(min(struct(-count, uf)) FILTER (WHERE uf IS NOT NULL)).uf AS usual_uf"
            ),
            F.expr(
                "sum(nvl2(uf, count, 0)) - max(nvl2(uf, count, 0)) AS other_uf_rows"
            ),
        )
    )
    mapping_counts = (
        read_table(spark, lake, "mun_ibge")
        .groupBy(F.col("cd_reg").alias("municipio"))
        .agg(F.count_distinct("cd7_ibge").alias("official_codes"))
    )
    problem_conditions = {
        "malformed_code": ~is_digits("municipio", 4).eqNullSafe(True),
        "no_name": F.isnull("nm_mun"),
        "no_official_code": F.coalesce("official_codes", F.lit(0)) == 0,
        "several_official_codes": F.col("official_codes") > 1,
        "several_states": F.col("other_uf_rows") > 0,
    }
    usage_with_names = lookup_join(
        code_usage, read_municipality_names(spark, lake, "nm_mun"), "municipio"
    )
    return (
        lookup_join(usage_with_names, mapping_counts, "municipio")
        .withColumn("problems", matching_labels(problem_conditions))
        .where("size(problems) > 0")
        .select(
            "municipio",
            "nm_mun",
            "establishment_rows",
            "usual_uf",
            "other_uf_rows",
            "problems",
        )
    )
