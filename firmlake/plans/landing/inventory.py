"""File inventory and duplicate detection for the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import format_page_date
from firmlake.functions.files import parent_folder, format_file_size
from firmlake.operators.joins import skew_join
from firmlake.plans.landing.freshness import add_folder_name
from firmlake.sources.archives import compute_archive_digests, target_table
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.listing import list_tree
from firmlake.workspace import materialize


def landing_inventory(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """List every file found by each run, with its folder, modification date and human-readable size."""
    return (
        add_folder_name(read_table(spark, lake, "landing_files"))
        .where("file_name IS NOT NULL")
        .select(
            "run_id",
            "folder",
            "file_name",
            "size_bytes",
            format_page_date("modified_at").alias("modified_day"),
            format_file_size("size_bytes").alias("size_label"),
        )
    )


def duplicate_archives(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find archives that are byte-identical to an earlier one and therefore load duplicate records into silver.

    ``first_archive_id`` identifies the earliest copy. Archives that are unreadable, have no target table, or target a
    different table than their copy create no duplicate records and are excluded. Digests are shuffled, not contents.
    """
    metadata_columns = ["archive_id", "folder", "file_name", "landed_at"]
    archives_with_target = (
        read_table(spark, lake, "landed_archives")
        .withColumn("target", target_table())
        .dropna(subset="target")
    )
    archives = materialize(
        compute_archive_digests(archives_with_target).where("readable")
    )
    duplicate_groups = (
        archives.groupBy("target", "digest")
        .agg(
            F.expr("min(struct(landed_at, archive_id)).archive_id AS first_archive_id"),
            F.expr("count(*) AS copies"),
        )
        .where("copies > 1")
    )
    duplicates = skew_join(archives, duplicate_groups, ["target", "digest"]).where(
        "archive_id <> first_archive_id"
    )
    return duplicates.select(*metadata_columns, "size_bytes", "first_archive_id")


def scan_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate file metadata for each folder under ``root`` without opening any files."""
    return (
        list_tree(spark, root)
        .where("file_name IS NOT NULL")
        .groupBy(parent_folder("dir_path").alias("folder"))
        .agg(
            F.expr("count(*) AS files"),
            F.expr("count_if(size_bytes = 0) AS empty_files"),
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr("max(size_bytes) AS largest_bytes"),
            F.expr("max(modified_at) AS modified_at"),
        )
    )
