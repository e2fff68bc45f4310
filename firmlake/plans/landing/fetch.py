"""Download a release from the publisher's live page into the landing area."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from firmlake.functions.files import format_file_size
from firmlake.plans.landing.decisions import (
    CONTINUE_MESSAGE,
    to_download_plan,
    build_download_plan,
    build_gate_messages,
    find_incomplete_files,
)
from firmlake.plans.landing.freshness import FORCED, get_watched_folders
from firmlake.plans.landing.layout import LANDING_ROOT, add_dimensions
from firmlake.sinks.published import publish
from firmlake.sources.lake import LakeOrPath, conform_to_schema
from firmlake.sources.listing import list_tree
from firmlake.sources.pages import parse_pages
from firmlake.sources.web import download, fetch_page
from firmlake.workspace import materialize, resolve_output_folder


class DownloadError(RuntimeError):
    """Raised when one or more planned files fail to download."""


def land_release(
    spark: SparkSession,
    lake: LakeOrPath,
    page_url: str,
    area: str,
    output: str | None = None,
    selection: str = "*",
    force: bool = False,
    resume: bool = False,
    connections: int = 8,
) -> str:
    """Download the selected files for every stale folder in ``<area>/RAW`` and return the JSON gate message.

    Only existing folders are watched. The lake's ``dim_map`` table is optional. Every download is attempted and
    logged in the output folder; if any fails, :class:`DownloadError` is raised and no message is returned. Successful
    downloads make their folder look fresh, so retry a failed run with ``resume``, which checks each file individually.
    """
    area = area.rstrip("/")
    run = spark.createDataFrame(
        [(0, selection, FORCED if force else None, fetch_page(page_url))],
        "run_id long, arquivo string, exec_manual string, html string",
    )
    pages = add_dimensions(materialize(parse_pages(run)), lake)
    listing = conform_to_schema(
        list_tree(spark, f"{area}/{LANDING_ROOT}").withColumn("run_id", F.lit(0)),
        "landing_files",
    )
    folders = get_watched_folders(listing)

    plan = (
        to_download_plan(find_incomplete_files(pages, listing))
        if resume
        else build_download_plan(pages, folders)
    )
    download_results = download(
        plan.where("status = 'ready'"), page_url, area, connections
    )
    log_path = f"{resolve_output_folder(spark, output)}/landing/download_log"
    log = publish(
        download_results.withColumn(
            "size_label", format_file_size("size_bytes")
        ).unionByName(plan.where("status <> 'ready'"), allowMissingColumns=True),
        log_path,
    )
    if failure_count := log.where("error IS NOT NULL").count():
        raise DownloadError(
            f"{failure_count} files could not be fetched; see {log_path}"
        )
    return (
        CONTINUE_MESSAGE
        if log.where("status = 'ready'").count()
        else build_gate_messages(pages, folders).first()["message"]
    )
