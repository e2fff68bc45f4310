"""Diagnostics for silent failures in landing runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import matching_labels
from firmlake.plans.landing.freshness import add_folder_name
from firmlake.plans.landing.layout import LANDING_FOLDERS, add_dimensions
from firmlake.plans.landing.links import folder_counts, read_run_pages
from firmlake.plans.landing.selection import selected_names, selection_tokens
from firmlake.sources.lake import LakeOrPath, read_table


def landing_run_diagnosis(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """List the landing runs that silently skip expected files, each with its ``problems``.

    The gate only reports whether a folder is stale. It does not detect a page with a missing date or
    missing links, a selection token that matches nothing, a missing folder (which is never populated),
    or an empty file left by an interrupted download.
    """
    listing_stats = (
        add_folder_name(read_table(spark, lake, "landing_files"))
        .where(F.col("folder").isin(*LANDING_FOLDERS))
        .groupBy("run_id")
        .agg(
            F.expr("count(DISTINCT folder) AS folders"),
            F.expr(
                "bool_or(file_name IS NOT NULL AND size_bytes = 0) AS has_empty_file"
            ),
        )
    )
    has_unmatched_token = F.exists(
        selection_tokens(), lambda token: F.size(selected_names(token)) == 0
    )
    problems = {
        "no_release_date": F.isnull("published"),
        "incomplete_release": F.exists(
            folder_counts(), lambda folder: ~folder["complete"]
        ),
        "selects_nothing": F.isnull("arquivo") | has_unmatched_token,
        "missing_folder": F.coalesce("folders", F.lit(0)) < len(LANDING_FOLDERS),
        "empty_file": F.col("has_empty_file"),
    }
    return (
        add_dimensions(read_run_pages(spark, lake, "started_at", "arquivo"), lake)
        .join(listing_stats, "run_id", "left")
        .select(
            "run_id",
            "started_at",
            "published",
            matching_labels(problems).alias("problems"),
        )
        .where("size(problems) > 0")
    )
