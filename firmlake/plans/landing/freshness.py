"""Freshness checks that compare landing folders with release dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import format_page_date
from firmlake.functions.files import parent_folder
from firmlake.operators.joins import skew_join
from firmlake.plans.landing.layout import UNWATCHED_FOLDER_PATTERNS
from firmlake.plans.landing.links import read_run_pages
from firmlake.sources.lake import LakeOrPath, read_table

# The value of the run argument exec_manual that forces a download.
FORCED = "1"


def publication_dates(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Read the date of the latest release from every fetched page; null if missing or malformed."""
    return read_run_pages(spark, lake).select(
        "run_id", "matches", "published_text", "published"
    )


def folder_freshness(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Check whether each run's watched folders are older than the release.

    ``stale_string`` is the result of comparing the two dates as ``dd/MM/yyyy`` strings. It is diagnostic
    only, and helps identify the runs that a scheduler with that bug handled incorrectly.
    """
    folders = _get_folder_staleness(spark, lake)
    is_later_as_string = F.col("published_text") > format_page_date("landed")
    stale_string = F.coalesce(
        (F.col("exec_manual") == FORCED) | is_later_as_string, F.lit(False)
    )
    return folders.select(
        "run_id",
        "folder",
        "landed",
        "published",
        "stale",
        stale_string.alias("stale_string"),
    )


def release_landing_lag(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Measure the landing lag per release and folder, using the runs where both dates are known."""
    return (
        _get_folder_staleness(spark, lake)
        .withColumn("days_behind", F.datediff("published", "landed"))
        .where("days_behind IS NOT NULL")
        .groupBy("published", "folder")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("count_if(days_behind > 0) AS runs_behind"),
            F.expr("min(started_at) AS first_seen"),
            F.expr("min(started_at) FILTER (WHERE days_behind <= 0) AS first_current"),
            F.expr("greatest(max(days_behind), 0) AS max_days_behind"),
        )
    )


def add_folder_name(listing: DataFrame) -> DataFrame:
    """Add a ``folder`` column with the folder name of each listing entry."""
    return listing.withColumn("folder", parent_folder("dir_path"))


def get_watched_folders(listing: DataFrame) -> DataFrame:
    """Return each run's watched folders, with the latest modification date as ``landed``."""
    files = add_folder_name(listing)
    for pattern in UNWATCHED_FOLDER_PATTERNS:
        files = files.where(~F.col("folder").contains(pattern))
    return files.groupBy("run_id", "folder").agg(
        F.to_date(F.max("modified_at")).alias("landed")
    )


def add_stale_flag(folders: DataFrame) -> DataFrame:
    """Add ``stale``: true if the run is forced, or if both dates are known and ``published`` is after ``landed``."""
    is_outdated = F.col("published") > F.col("landed")
    return folders.withColumn(
        "stale",
        F.coalesce((F.col("exec_manual") == FORCED) | is_outdated, F.lit(False)),
    )


def _get_folder_staleness(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    pages = read_run_pages(spark, lake, "exec_manual", "started_at")
    return add_stale_flag(
        skew_join(
            get_watched_folders(read_table(spark, lake, "landing_files")),
            pages,
            "run_id",
        )
    )
