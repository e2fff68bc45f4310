"""Load the landed code lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.grouping import latest_per_key
from firmlake.plans.silver.loading import LANDING_ORDER
from firmlake.session import run_concurrently
from firmlake.sinks.published import publish
from firmlake.sources.archives import (
    CODE_LISTS,
    read_archive_lines,
    parse_records,
    get_rejected_records,
)
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import SCHEMAS
from firmlake.workspace import materialize, resolve_output_folder


def code_list_archive_load(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Rebuild the silver tables ``codigos`` and ``municipios`` from all landed code lists.

    Each code takes its label from its latest record. Every file is a full snapshot of its list, so a code missing
    from the latest one is flagged ``retired``; it is kept because old rows still reference it. Files with no records
    do not retire any codes. Unreadable archives, malformed lines and lines without a code are quarantined.
    """
    silver_path = f"{resolve_output_folder(spark, output)}/silver"
    lines = read_archive_lines(
        read_table(spark, lake, "landed_code_archives"), CODE_LISTS
    )
    is_missing_code = (F.col("outcome") == "good") & F.col("line").startswith('"";')
    lines = materialize(
        lines.withColumn(
            "outcome", F.when(is_missing_code, "no_code").otherwise(F.col("outcome"))
        )
    )

    records = parse_records(lines, *CODE_LISTS).withColumnRenamed("target", "lista")
    latest_records = latest_per_key(records, ["lista", "cod"], LANDING_ORDER)
    archive_order = F.struct("landed_at", "archive_id")
    # Safe to broadcast: one row for each of the six code lists.
    latest_archives = F.broadcast(
        records.groupBy("lista").agg(F.max(archive_order).alias("newest"))
    )
    is_retired = (archive_order < F.col("newest")).alias("retired")
    codes = materialize(
        latest_records.join(latest_archives, "lista").select(
            "lista", "cod", "descricao", "archive_id", is_retired
        )
    )

    is_municipality = F.col("lista") == "municipio"
    run_concurrently(
        lambda: publish(
            codes.where(is_municipality).select(SCHEMAS["municipios"].names),
            f"{silver_path}/municipios",
        ),
        lambda: publish(
            codes.where(~is_municipality).select(SCHEMAS["codigos"].names),
            f"{silver_path}/codigos",
        ),
        lambda: publish(
            get_rejected_records(lines), f"{silver_path}/code_lists_quarantine"
        ),
    )
    return codes
