"""Load landed ZIP archives into silver tables. Invalid input is quarantined without failing the load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.grouping import latest_per_key
from firmlake.session import run_concurrently
from firmlake.sinks.published import publish
from firmlake.sinks.versioned import VersionedTable
from firmlake.sources.archives import (
    SILVER_TABLES,
    read_archive_lines,
    read_archive_lines_by_id,
    parse_records,
    get_rejected_records,
    target_table,
)
from firmlake.sources.lake import VERSIONED, LakeOrPath, Location, read_table
from firmlake.sources.schemas import COMPANY_KEY, SCHEMAS
from firmlake.workspace import materialize, materialize_counted, resolve_output_folder

# Sort order for landed records: among records with the same key, the last one is the most recent.
LANDING_ORDER = ["landed_at", "archive_id", "line_no"]


def archives_to_silver(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Incrementally append new archives to their silver tables and return the full load log.

    A load first claims its archives under a batch ID, then appends that batch to each table, and writes
    the log last. An interrupted load is retried with the same archives and batch ID, and tables that
    already have the batch skip it. Loads are therefore idempotent: no archive is loaded twice.
    """
    silver_path = f"{resolve_output_folder(spark, output)}/silver"
    archives = read_table(spark, lake, "landed_archives")
    claims = VersionedTable(
        spark, f"{silver_path}/load_claims", "archive_id long, load int"
    )
    load_log = VersionedTable(
        spark,
        f"{silver_path}/load_log",
        "archive_id long, target string, status string, good_lines long, rejected_lines long",
    )

    def load_batch(batch_id: int, claimed_ids: DataFrame) -> None:
        lines = materialize(read_archive_lines_by_id(archives, claimed_ids))
        batches = {table: parse_records(lines, table) for table in SILVER_TABLES} | {
            "load_quarantine": get_rejected_records(lines)
        }
        run_concurrently(
            *(
                partial(
                    VersionedTable(spark, f"{silver_path}/{name}").append, df, batch_id
                )
                for name, df in batches.items()
            )
        )
        load_log.append(
            _summarize_load_outcomes(
                archives.join(claimed_ids, "archive_id", "left_semi"), lines
            ),
            batch_id,
        )

    last_batch_id = (
        claims.read().agg(F.max("load")).first()[0] if claims.exists() else 0
    )
    if last_batch_id and not load_log.has_batch(last_batch_id):
        load_batch(
            last_batch_id,
            materialize(
                claims.read().where(F.col("load") == last_batch_id).select("archive_id")
            ),
        )
    unclaimed_ids, unclaimed_count = materialize_counted(
        archives.select("archive_id").join(claims.read(), "archive_id", "anti")
    )
    if unclaimed_count:
        claims.append(
            unclaimed_ids.withColumn("load", F.lit(last_batch_id + 1)),
            last_batch_id + 1,
        )
        load_batch(last_batch_id + 1, unclaimed_ids)
    return load_log.read()


def get_silver_locations(output: str) -> dict[str, Location]:
    """Return the locations of the four tables written by :func:`archives_to_silver`, for use in a ``Lake``."""
    return {
        table: Location(f"{output}/silver/{table}", VERSIONED)
        for table in SILVER_TABLES
    }


def read_loaded_records(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read all records loaded into ``table`` by :func:`archives_to_silver`, with the ``LANDING_ORDER`` columns."""
    schema = f"archive_id long, landed_at timestamp_ntz, line_no long, {SCHEMAS[table].toDDL()}"
    return VersionedTable(
        spark, get_silver_locations(output)[table].path, schema
    ).read()


def establishment_archive_load(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Rebuild a silver table from all establishment archives, keeping each row's archive ID and line number."""
    silver_path = f"{resolve_output_folder(spark, output)}/silver"
    records = _extract_table_records(
        spark,
        lake,
        "estabelecimentos",
        f"{silver_path}/landed_establishments_quarantine",
    )
    return publish(records.drop("landed_at"), f"{silver_path}/landed_establishments")


def company_archive_merge(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Upsert companies from the landed archives into the company table and return the full table.

    A company's last line in its latest archive replaces all its existing rows. ``action`` is relative to
    the extract, not to a previous merge, so the merge is idempotent.
    """
    silver_path = f"{resolve_output_folder(spark, output)}/silver"
    extract = read_table(spark, lake, "empresas")
    table = VersionedTable(spark, f"{silver_path}/current_companies")
    if not table.exists():
        table.overwrite(
            extract.selectExpr(
                "*", "'kept' AS action", "CAST(NULL AS BIGINT) AS archive_id"
            )
        )

    records = _extract_table_records(
        spark, lake, "empresas", f"{silver_path}/current_companies_quarantine"
    )
    latest_records = latest_per_key(
        records.dropna(subset=COMPANY_KEY), COMPANY_KEY, LANDING_ORDER
    )
    existing_keys = (
        extract.select(COMPANY_KEY).distinct().withColumn("action", F.lit("updated"))
    )
    upserts = latest_records.join(existing_keys, COMPANY_KEY, "left").fillna(
        {"action": "inserted"}
    )
    table.merge(upserts.select(*extract.columns, "action", "archive_id"), COMPANY_KEY)
    return table.read()


def _extract_table_records(
    spark: SparkSession, lake: LakeOrPath, table: str, quarantine_path: str
) -> DataFrame:
    """Parse the records from all archives for ``table`` and write rejected input to ``quarantine_path``."""
    lines = materialize(
        read_archive_lines(read_table(spark, lake, "landed_archives"), [table])
    )
    publish(get_rejected_records(lines), quarantine_path)
    return parse_records(lines, table)


def _summarize_load_outcomes(archives: DataFrame, lines: DataFrame) -> DataFrame:
    outcome_counts = lines.groupBy("archive_id").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in ("good", "rejected", "unreadable")
        )
    )
    return (
        archives.select("archive_id", target_table().alias("target"))
        .join(outcome_counts, "archive_id", "left")
        .selectExpr(
            "archive_id",
            "target",
            "CASE WHEN target IS NULL THEN 'skipped' WHEN unreadable > 0 THEN 'unreadable' ELSE 'loaded' END AS status",
            "coalesce(good, 0) AS good_lines",
            "coalesce(rejected, 0) AS rejected_lines",
        )
    )
