"""Reports by company size class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import is_active
from firmlake.operators.grouping import share_of_group
from firmlake.operators.joins import lookup_join
from firmlake.plans.fact.size_classes import distinct_classes, with_observed_class
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.lookups import read_municipality_names, deduplicate_crosswalk
from firmlake.sources.schemas import ESTABLISHMENT_KEY

# Maps each pivot column to the observed size class it counts.
CLASS_COLUMNS = {
    "gov": "GOV",
    "sfl": "SFL",
    "mei": "MEI",
    "micro": "Micro",
    "pequena": "Pequena",
    "media_grande": "Média e grande",
    "nao_informado": "Nao informado",
}


def size_class_crosstab(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Cross-tabulate companies by official and observed size class to show where the two disagree."""
    return (
        distinct_classes(spark, lake, "nm_porte_receita", "nm_porte_obs")
        .groupBy("nm_porte_receita", "nm_porte_obs")
        .agg(F.count("*").alias("companies"))
        .withColumn("share", share_of_group("companies", "nm_porte_receita"))
    )


def municipality_size_pivot(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count active establishments by municipality and size class, with the IBGE code used in official statistics.

    An establishment whose company has multiple classes is counted in each, but only once in ``total``.
    """
    active = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active())
        .select("municipio", *ESTABLISHMENT_KEY)
    )
    counts = (
        with_observed_class(spark, lake, active)
        .groupBy(active.columns)
        .agg(
            *(
                F.bool_or(F.col("nm_porte_obs") == size).alias(column)
                for column, size in CLASS_COLUMNS.items()
            )
        )
        .groupBy("municipio")
        .agg(
            *(F.count_if(column).alias(column) for column in CLASS_COLUMNS),
            F.count("*").alias("total")
        )
    )
    ibge_codes = deduplicate_crosswalk(read_table(spark, lake, "mun_ibge")).toDF(
        "municipio", "cd_mun_ibg"
    )
    counts_with_names = lookup_join(
        counts, read_municipality_names(spark, lake, "nm_mun"), "municipio"
    )
    return lookup_join(counts_with_names, ibge_codes, "municipio").select(
        "municipio", "nm_mun", "cd_mun_ibg", *CLASS_COLUMNS, "total"
    )
