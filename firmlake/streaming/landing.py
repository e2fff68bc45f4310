"""Streaming jobs over the pages and archives fetched by the landing job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.buckets import BUCKET_COLUMN, build_bucket_filter, with_bucket
from firmlake.plans.fact.partners import (
    PARTNER_LISTS,
    format_partner_lists,
    aggregate_partner_sets,
)
from firmlake.sinks.versioned import VersionedTable
from firmlake.sources.archives import (
    read_archive_lines,
    parse_records,
    get_rejected_records,
)
from firmlake.sources.lake import LakeOrPath, stream_table
from firmlake.sources.pages import parse_pages
from firmlake.sources.schemas import COMPANY_KEY
from firmlake.streaming.runner import FILES_PER_BATCH, process_available_batches
from firmlake.workspace import materialize, resolve_output_folder


def stream_new_publications(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each release found on the fetched pages, with its first-seen and last-seen timestamps."""
    runs = stream_table(spark, lake, "landing_runs", files_per_batch).select(
        "run_id", "started_at", "html"
    )
    releases = (
        parse_pages(runs)
        .where("published IS NOT NULL")
        .groupBy("published")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("min(struct(started_at, run_id)).run_id AS first_run_id"),
            F.expr("min(started_at) AS first_seen"),
            F.expr("max(started_at) AS last_seen"),
        )
        .withColumn("days_to_notice", F.datediff(F.to_date("first_seen"), "published"))
    )
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/landing/releases",
        releases.schema,
    )
    return process_available_batches(
        releases, table, lambda batch_df, _: table.merge(batch_df, ["published"])
    )


def stream_partner_archives(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally merge newly landed partner archives into each company's partner lists.

    Archives only add to the lists. The lists are stored as arrays because a name may contain a comma,
    the delimiter of the returned lists. Rejected lines and unreadable archives are quarantined. Each micro-batch
    reads only the target table buckets that contain its companies.
    """
    silver_dir = f"{resolve_output_folder(spark, output)}/silver"
    lines = read_archive_lines(
        stream_table(spark, lake, "landed_archives", files_per_batch), ["socios"]
    )
    schema = ", ".join(
        [
            "cnpj_basico string",
            *(f"{name} array<string>" for name in PARTNER_LISTS),
            f"{BUCKET_COLUMN} int",
        ]
    )
    table = VersionedTable(
        spark, f"{silver_dir}/landed_partners", schema, sorted_by=BUCKET_COLUMN
    )
    quarantine_table = VersionedTable(spark, f"{silver_dir}/landed_partners_quarantine")

    def merge_partner_lists(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(get_rejected_records(batch_df), batch_id)
        new_partners = materialize(
            aggregate_partner_sets(
                parse_records(batch_df, "socios").dropna(subset=COMPANY_KEY)
            )
        )
        bucket_rows = table.read(build_bucket_filter(new_partners, "cnpj_basico"))
        existing_partners = bucket_rows.join(
            new_partners, COMPANY_KEY, "left_semi"
        ).select(*COMPANY_KEY, F.struct("*").alias("known"))
        merged_partners = new_partners.join(
            existing_partners, COMPANY_KEY, "left"
        ).selectExpr(
            *COMPANY_KEY,
            *(
                f"coalesce(sort_array(array_union({name}, known.{name})), {name}) AS {name}"
                for name in PARTNER_LISTS
            ),
        )
        table.merge(with_bucket(merged_partners, "cnpj_basico"), COMPANY_KEY)

    return format_partner_lists(
        process_available_batches(lines, table, merge_partner_lists)
    )
