"""Establishment samples for field surveys."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.registry import division, is_active
from firmlake.operators.sampling import stratified_sample
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import ESTABLISHMENT_KEY


def stratified_survey_sample(
    spark: SparkSession, lake: LakeOrPath, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of active establishments, stratified by state and sector.

    Every stratum is represented, and its weights sum to its size. Changing the seed changes the sample.
    """
    active_df = read_table(spark, lake, "estabelecimentos").where(is_active())
    population_df = active_df.select(
        "uf", division().alias("division"), *ESTABLISHMENT_KEY
    ).distinct()
    return stratified_sample(population_df, ["uf", "division"], one_in, seed)
