"""Convert raw establishment records to a typed schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions import registry
from firmlake.operators.grouping import collect_sorted_set
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.sinks.published import publish
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import ESTABLISHMENT_KEY
from firmlake.workspace import resolve_output_folder


def establishments_typed(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Publish one row per establishment, with parsed dates and the secondary activities as an array.

    Malformed values become null. Deduplication keeps the row with the latest status date, breaking ties by
    the remaining columns in order. Secondary activities are collected from all of an establishment's rows.
    """
    typed_struct = F.struct(
        registry.status_date().alias("status_date"),
        "situacao_cadastral",
        registry.opening_date().alias("start_date"),
        "municipio",
        registry.main_activity().alias("main_activity"),
        F.when(registry.is_head_office(), True)
        .when(registry.is_branch(), False)
        .alias("is_head_office"),
    )
    establishments = (
        ensure_scan_parallelism(read_table(spark, lake, "estabelecimentos"))
        .select(
            *ESTABLISHMENT_KEY,
            typed_struct.alias("typed"),
            registry.secondary_activities().alias("activities"),
        )
        .withColumn("activity", F.explode_outer("activities"))
        .groupBy(ESTABLISHMENT_KEY)
        .agg(
            F.max("typed").alias("typed"),
            collect_sorted_set("activity").alias("secondary_activities"),
        )
        .select(*ESTABLISHMENT_KEY, "typed.*", "secondary_activities")
    )
    return publish(
        establishments,
        f"{resolve_output_folder(spark, output)}/silver/typed_establishments",
    )
