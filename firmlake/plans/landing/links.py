"""Download links extracted from the publication pages. None of these jobs groups or joins the links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.plans.landing.layout import (
    DIMENSION_FOLDER,
    FILES_PER_TABLE,
    MULTIPART_TABLES,
    dimension_files,
    landing_folder,
    add_dimensions,
)
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.pages import parse_pages


def read_run_pages(
    spark: SparkSession, lake: LakeOrPath, *run_columns: str
) -> DataFrame:
    """Read each run's ``run_id``, the requested columns and the fields parsed from its page."""
    return parse_pages(
        read_table(spark, lake, "landing_runs").select("run_id", *run_columns, "html")
    )


def page_links(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """List the download links of every fetched page, each with its position and landing folder."""
    links = read_run_pages(spark, lake).selectExpr(
        "run_id", "posexplode(links) AS (pos, href)"
    )
    return add_dimensions(links, lake).select(
        *links.columns, landing_folder(F.col("href")).alias("folder")
    )


def dimension_links(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find the link to each dimension file on every fetched page; null if the link is missing."""
    return add_dimensions(read_run_pages(spark, lake), lake).select(
        "run_id", F.inline(dimension_files())
    )


def theme_file_counts(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count each page's files per folder to detect an incomplete release before it is loaded.

    A multipart table needs exactly ten links, all distinct. The dimension folder needs a link for every dimension.
    """
    return add_dimensions(read_run_pages(spark, lake), lake).select(
        "run_id", F.inline(folder_counts())
    )


def folder_counts() -> Column:
    """Build an array of (``folder``, ``files``, ``linked``, ``complete``) from ``links`` and ``dimensions``."""

    def build_folder_entry(
        folder: str, hrefs: Column, expected: Column | int
    ) -> Column:
        return F.struct(
            F.lit(folder).alias("folder"),
            hrefs.alias("hrefs"),
            F.lit(expected).alias("expected"),
        )

    def check_completeness(entry: Column) -> Column:
        hrefs = entry["hrefs"]
        expected = entry["expected"]
        # Dimensions may share a link, but the links of a multipart table must be distinct.
        valid_hrefs = F.when(
            entry["folder"] == DIMENSION_FOLDER, F.array_compact(hrefs)
        ).otherwise(F.array_distinct(hrefs))
        file_count = F.size(hrefs).cast("long")
        link_count = F.size(valid_hrefs).cast("long")
        is_complete = (file_count == expected) & (link_count == expected)
        return F.struct(
            entry["folder"].alias("folder"),
            file_count.alias("files"),
            link_count.alias("linked"),
            is_complete.alias("complete"),
        )

    table_entries = (
        build_folder_entry(table.folder, table.links(), FILES_PER_TABLE)
        for table in MULTIPART_TABLES
    )
    dimension_entry = build_folder_entry(
        DIMENSION_FOLDER, dimension_files()["href"], F.size("dimensions")
    )
    return F.transform(F.array(*table_entries, dimension_entry), check_completeness)
