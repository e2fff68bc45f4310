"""File manifest for each release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.plans.landing.layout import (
    DIMENSION_FOLDER,
    default_dimensions,
    landing_folder,
)
from firmlake.plans.landing.links import read_run_pages
from firmlake.sources.lake import LakeOrPath


def release_manifest(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Build each release's file manifest from all fetched pages, so that one broken page does not drop files.

    Mirrors of a file are deduplicated, keeping the latest link. Only ``landing_runs`` is read, so dimensions
    come from the built-in mapping.
    """
    href = F.col("href")
    file_name = F.substring_index(
        F.substring_index(F.substring_index(href, "?", 1), "#", 1), "/", -1
    )
    links = (
        read_run_pages(spark, lake, "started_at")
        .where("published IS NOT NULL")
        .select(
            "run_id",
            "started_at",
            "published",
            F.posexplode("links").alias("pos", "href"),
        )
        .withColumn("dimensions", default_dimensions())
        .withColumns({"folder": landing_folder(href), "source_file": file_name})
        .where("folder IS NOT NULL")
    )
    files = links.groupBy("published", "folder", "source_file").agg(
        F.max_by(href, F.struct("started_at", "run_id", "pos")).alias("href"),
        F.count_distinct("run_id").alias("runs"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    is_dimension = F.col("folder") == DIMENSION_FOLDER
    dims = F.filter(
        default_dimensions(),
        lambda dimension: is_dimension & href.contains(dimension["token"]),
    )["dim"]
    return files.select(
        *files.columns[:4], dims.alias("dims"), "runs", "first_seen", "last_seen"
    )
