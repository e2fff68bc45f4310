"""Normalised address matching and fuzzy trade name matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import is_active
from firmlake.functions.text import normalize_name
from firmlake.operators.similarity import find_similar_names
from firmlake.sources.lake import LakeOrPath, read_table

ADDRESS_KEY = ["municipio", "street", "house_number"]


def shared_addresses(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find addresses where multiple companies have active establishments."""
    return (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active())
        .withColumns(address_columns())
        .where("municipio IS NOT NULL AND house_number IS NOT NULL")
        .groupBy(*ADDRESS_KEY, "cnpj_basico")
        .agg(F.count_distinct("cnpj_ordem").alias("establishments"))
        .groupBy(ADDRESS_KEY)
        # count("street") is zero for null streets, which avoids normalising the street again in a null filter.
        .agg(
            F.count("street").alias("companies"),
            F.sum("establishments").alias("establishments"),
        )
        .where("companies > 1")
    )


def similar_trade_names(
    spark: SparkSession, lake: LakeOrPath, threshold: float = 0.7
) -> DataFrame:
    """Find all pairs of near-duplicate trade names within a municipality.

    Matches suggest imitations or duplicate registrations. ``similarity`` is the Jaccard index of the
    trigrams of the two normalised names.
    """
    names = (
        read_table(spark, lake, "estabelecimentos")
        .where("municipio IS NOT NULL AND nome_fantasia IS NOT NULL")
        .select("municipio", normalize_name("nome_fantasia").alias("name"))
    )
    return find_similar_names(names, "municipio", threshold)


def address_columns() -> dict[str, Column]:
    """Return the normalised ``street`` and the ``house_number`` without leading zeros; invalid values become null."""
    return {
        "street": F.nullif(normalize_name("logradouro"), F.lit("")),
        "house_number": F.nullif(
            F.regexp_extract("numero", r"\A0*([1-9][0-9]*)\z", 1), F.lit("")
        ),
    }
