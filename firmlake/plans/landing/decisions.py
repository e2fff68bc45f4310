"""Landing run planning: which files to download and whether downstream jobs should run.

Each run is an independent row. An invalid page or missing link is reported for that run and does not fail the job.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.grouping import greatest_per_key
from firmlake.operators.joins import skew_join
from firmlake.plans.landing.freshness import (
    get_watched_folders,
    add_folder_name,
    add_stale_flag,
)
from firmlake.plans.landing.layout import (
    DIMENSION_FOLDER,
    LANDING_ROOT,
    MULTIPART_TABLES,
    MultipartTable,
    dimension_files,
    add_dimensions,
)
from firmlake.plans.landing.links import read_run_pages
from firmlake.plans.landing.selection import is_selected, selection_tokens
from firmlake.session import run_concurrently
from firmlake.sinks.published import publish
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.workspace import materialize, resolve_output_folder

# The two gate messages that the scheduler accepts.
CONTINUE_MESSAGE = json.dumps({"continue": "1"})
STOP_MESSAGE = json.dumps({"continue": "0"})

_FILE_KEY = ["run_id", "folder", "file_name"]


def landing_download_plan(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Build and publish the download plan: the files each run must fetch and their target paths.

    A file is included if the run's argument selects it and its folder is stale. A dimension with no
    link on the page gets the status ``missing_link``.
    """
    pages = read_run_pages(spark, lake, "arquivo", "exec_manual")
    folders = get_watched_folders(read_table(spark, lake, "landing_files"))
    return _publish(
        build_download_plan(add_dimensions(pages, lake), folders),
        output,
        "download_plan",
    )


def landing_gate(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Return each run's JSON gate message, which tells the scheduler to continue if any folder is stale."""
    return build_gate_messages(
        read_run_pages(spark, lake, "exec_manual"),
        get_watched_folders(read_table(spark, lake, "landing_files")),
    )


def landing_resume_plan(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Publish a plan to resume an interrupted download: the selected files that are missing, empty or outdated.

    A single new file makes its whole folder look fresh, so this job checks each file individually.
    """
    pages = add_dimensions(read_run_pages(spark, lake, "arquivo"), lake)
    return _publish(
        find_incomplete_files(pages, read_table(spark, lake, "landing_files")),
        output,
        "resume_plan",
    )


def publish_landing_decisions(
    spark: SparkSession, lake: LakeOrPath, output: str
) -> tuple[DataFrame, DataFrame]:
    """Publish and return the download plan and gate messages, reading pages and listings only once."""
    pages, folders = run_concurrently(
        lambda: materialize(read_run_pages(spark, lake, "arquivo", "exec_manual")),
        lambda: materialize(
            get_watched_folders(read_table(spark, lake, "landing_files"))
        ),
    )
    plan, gate_messages = run_concurrently(
        lambda: _publish(
            build_download_plan(add_dimensions(pages, lake), folders),
            output,
            "download_plan",
        ),
        lambda: _publish(build_gate_messages(pages, folders), output, "gate_messages"),
    )
    return plan, gate_messages


def build_download_plan(pages: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the selected files in stale folders, each with its ``target`` path and ``status``."""
    return to_download_plan(
        add_stale_flag(_selected_files(pages, folders)).where("stale")
    )


def find_incomplete_files(pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the selected files that are missing, empty or older than the release, each with a ``reason``."""
    selected_files = _selected_files(pages, get_watched_folders(listing))
    entries = add_folder_name(listing).select(*_FILE_KEY, "modified_at", "size_bytes")
    landed_files = greatest_per_key(entries, _FILE_KEY).withColumn(
        "is_listed", F.lit(True)
    )
    reason = (
        F.when(F.isnull("is_listed"), "missing")
        .when(F.coalesce("size_bytes", F.lit(0)) <= 0, "empty")
        .when(F.col("published") > F.to_date("modified_at"), "outdated")
    )
    checked_files = selected_files.join(landed_files, _FILE_KEY, "left").select(
        *_FILE_KEY, "href", reason.alias("reason")
    )
    return checked_files.where("reason IS NOT NULL")


def to_download_plan(files: DataFrame) -> DataFrame:
    """Convert file rows to the downloader's input schema."""
    return files.select(
        *_FILE_KEY,
        "href",
        F.concat_ws("/", F.lit(LANDING_ROOT), "folder", "file_name").alias("target"),
        F.when(F.isnull("href"), "missing_link").otherwise("ready").alias("status"),
    )


def build_gate_messages(pages: DataFrame, folders: DataFrame) -> DataFrame:
    """Return one row per run with its ``folders`` and ``stale_folders`` counts and its gate ``message``."""
    # Pre-aggregate so that each run contributes at most one row per date to the join.
    daily_counts = folders.groupBy("run_id", "landed").count()
    return (
        add_stale_flag(pages.join(daily_counts, "run_id", "left"))
        .groupBy("run_id")
        .agg(
            F.expr("coalesce(sum(count), 0) AS folders"),
            F.expr("coalesce(sum(count) FILTER (WHERE stale), 0) AS stale_folders"),
        )
        .withColumn(
            "message",
            F.when(F.col("stale_folders") > 0, CONTINUE_MESSAGE).otherwise(
                STOP_MESSAGE
            ),
        )
    )


def _selected_files(pages: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the files selected by each run's argument, limited to the run's watched folders."""

    def build_file_entry(
        folder: str, selected_as: Column, stem: Column, href: Column
    ) -> Column:
        return F.struct(
            F.lit(folder).alias("folder"),
            selected_as.alias("selected_as"),
            F.concat(stem, F.lit(".zip")).alias("file_name"),
            href.alias("href"),
        )

    def build_part_entries(table: MultipartTable) -> Column:
        name = F.lit(table.folder.upper())
        prefix = F.lit(table.file_prefix)
        return F.transform(
            table.links(),
            lambda href, index: build_file_entry(
                table.folder, name, F.concat_ws("_", prefix, index), href
            ),
        )

    dimension_entries = F.transform(
        dimension_files(),
        lambda file: build_file_entry(
            DIMENSION_FOLDER, file["dim"], file["dim"], file["href"]
        ),
    )
    files = (
        pages.withColumn("tokens", selection_tokens())
        .select(
            "*",
            F.inline_outer(
                F.concat(*map(build_part_entries, MULTIPART_TABLES), dimension_entries)
            ),
        )
        .where(is_selected(F.col("selected_as"), F.col("tokens")))
    )
    return skew_join(
        files.drop("links", "dimensions", "tokens"), folders, ["run_id", "folder"]
    )


def _publish(df: DataFrame, output: str | None, name: str) -> DataFrame:
    return publish(
        df, f"{resolve_output_folder(df.sparkSession, output)}/landing/{name}"
    )
