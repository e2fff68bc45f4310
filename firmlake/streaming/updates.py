"""Streaming jobs over the establishment change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import CLOSED, has_status
from firmlake.operators.buckets import (
    BUCKET_COLUMN,
    build_bucket_filter,
    store_by_bucket,
    with_bucket,
)
from firmlake.operators.joins import skew_join
from firmlake.plans.fact.build import FACT_COLUMNS, FactLookups
from firmlake.plans.silver.history import get_value_changes
from firmlake.plans.silver.updates import get_latest_updates
from firmlake.sinks.versioned import VersionedTable
from firmlake.sources.lake import LakeOrPath, read_table, stream_table
from firmlake.sources.schemas import ESTABLISHMENT_KEY
from firmlake.streaming.runner import FILES_PER_BATCH, process_available_batches
from firmlake.workspace import resolve_output_folder

# An update is late if it arrives more than this long after its event time.
LATE_AFTER = "INTERVAL 24 HOURS"


def stream_establishment_state(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table with the current state of every changed establishment.

    The state store holds each establishment's latest update, including tombstones, so an older update
    that arrives late can't overwrite a newer one or restore a deleted record.
    """
    latest_updates = get_latest_updates(
        stream_table(spark, lake, "estab_updates", files_per_batch)
    )
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/silver/changed_establishments",
        latest_updates.drop("removed").schema,
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            batch_df.where("NOT removed").drop("removed"),
            ESTABLISHMENT_KEY,
            delete=batch_df.where("removed"),
        )

    return process_available_batches(latest_updates, table, upsert_batch)


def stream_fact_feed(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Build fact rows from incoming updates, excluding deletes, and append them to a gold feed.

    The company lookup tables are prepared once per run, so each micro-batch reads only its companies' buckets.
    """
    updates = _deduplicate_updates(
        stream_table(spark, lake, "estab_updates", files_per_batch).where("NOT removed")
    )
    lookups = FactLookups.read(spark, lake).prepared()
    schema = ", ".join(
        [
            "update_id long",
            "changed_at timestamp_ntz",
            *(f"{name} string" for name in FACT_COLUMNS),
        ]
    )
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output)}/gold/fact_feed", schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            lookups.narrowed_to(batch_df).enrich(
                batch_df, carry=["update_id", "changed_at"]
            ),
            batch_id,
        )

    return process_available_batches(updates, table, append_batch)


def stream_daily_update_counts(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor the feed by counting updates, deletes, closures and late arrivals per event date and state (``uf``)."""
    daily_counts = (
        _deduplicate_updates(
            stream_table(spark, lake, "estab_updates", files_per_batch)
        )
        .groupBy(F.to_date("changed_at").alias("day"), "uf")
        .agg(
            F.count("*").alias("updates"),
            F.count_if("removed").alias("removals"),
            F.count_if(~F.col("removed") & has_status(CLOSED)).alias("closed"),
            F.count_if(F.expr(f"received_at > changed_at + {LATE_AFTER}")).alias(
                "late"
            ),
        )
    )
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/monitoring/daily_update_counts",
        daily_counts.schema,
    )
    return process_available_batches(
        daily_counts, table, lambda batch_df, _: table.merge(batch_df, ["day", "uf"])
    )


def stream_status_transitions(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each establishment's registry status transitions.

    A late update can invalidate existing transitions, so each micro-batch recomputes them for the affected
    establishments. The status history is stored in a table because per-key state would require all of an
    establishment's updates, however many, to fit in one task. Each micro-batch reads only its companies' buckets
    of the history table and the initial snapshot.
    """
    silver_dir = f"{resolve_output_folder(spark, output)}/silver"
    status_updates = (
        stream_table(spark, lake, "estab_updates", files_per_batch)
        .where("NOT removed AND situacao_cadastral IS NOT NULL")
        .select(
            "update_id",
            *ESTABLISHMENT_KEY,
            "changed_at",
            "removed",
            "situacao_cadastral",
        )
    )
    snapshot = read_table(spark, lake, "estabelecimentos").select(
        *ESTABLISHMENT_KEY, "situacao_cadastral"
    )
    bucketed_snapshot = store_by_bucket(snapshot, "cnpj_basico")
    history_table = VersionedTable(
        spark, f"{silver_dir}/status_updates", sorted_by=BUCKET_COLUMN
    )
    table = VersionedTable(
        spark,
        f"{silver_dir}/status_transitions",
        "update_id long, cnpj_basico string, cnpj_ordem string, changed_at timestamp_ntz, "
        "old_status string, new_status string",
    )

    def recompute_transitions(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(with_bucket(batch_df, "cnpj_basico"), batch_id)
        affected_keys = batch_df.select(ESTABLISHMENT_KEY).distinct()
        bucket_filter = build_bucket_filter(batch_df, "cnpj_basico")
        updates = skew_join(
            history_table.read(bucket_filter),
            affected_keys,
            ESTABLISHMENT_KEY,
            "left_semi",
        )
        changes = get_value_changes(
            updates, bucketed_snapshot.where(bucket_filter), "situacao_cadastral"
        )
        transitions = changes.withColumnsRenamed(
            {"old_value": "old_status", "new_value": "new_status"}
        )
        table.merge(transitions, ESTABLISHMENT_KEY, delete=affected_keys)

    return process_available_batches(status_updates, table, recompute_transitions)


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by update ID. Redeliveries can arrive at any time, so there is no watermark; state holds only IDs."""
    return updates.dropDuplicates(["update_id"])
