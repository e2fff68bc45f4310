"""Apply the change data capture (CDC) feed to the establishments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import matching_labels
from firmlake.operators.grouping import latest_per_key
from firmlake.operators.joins import skew_join
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.sinks.versioned import VersionedTable
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import ESTABLISHMENT_COLUMNS, ESTABLISHMENT_KEY
from firmlake.workspace import materialize, resolve_output_folder

# Updates are applied in this order, regardless of late or duplicate delivery.
UPDATE_ORDER = ["changed_at", "update_id"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each establishment, including deletes."""
    return latest_per_key(updates.drop("received_at"), ESTABLISHMENT_KEY, UPDATE_ORDER)


def establishment_upsert(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the establishments table and return the full table.

    The latest update for each establishment is applied as an upsert or a delete; ``update_id`` is null for
    rows that were never updated. If the table doesn't exist in the output folder, it is initialized from
    the extract. The feed contains all changes since the extract, so the merge is idempotent.
    """
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output)}/silver/current_establishments"
    )
    if not table.exists():
        extract = ensure_scan_parallelism(read_table(spark, lake, "estabelecimentos"))
        table.overwrite(extract.withColumn("update_id", F.lit(None).cast("long")))
    latest_updates = materialize(
        get_latest_updates(read_table(spark, lake, "estab_updates"))
    )
    upserts = latest_updates.where("NOT removed").select(
        *ESTABLISHMENT_COLUMNS, "update_id"
    )
    table.merge(upserts, ESTABLISHMENT_KEY, delete=latest_updates.where("removed"))
    return table.read()


def establishment_field_changes(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Report which establishments were inserted, removed or changed since the extract, and in which columns.

    A column counts as changed if its new value matches none of the establishment's rows in the extract.
    """
    value_columns = sorted(set(ESTABLISHMENT_COLUMNS) - set(ESTABLISHMENT_KEY))
    latest_updates = materialize(
        get_latest_updates(read_table(spark, lake, "estab_updates"))
    )
    new_values = latest_updates.select(
        *ESTABLISHMENT_KEY, F.struct(*value_columns).alias("new")
    )
    column_diffs = (
        skew_join(
            read_table(spark, lake, "estabelecimentos"), new_values, ESTABLISHMENT_KEY
        )
        .groupBy(ESTABLISHMENT_KEY)
        .agg(
            *(
                F.expr(f"bool_and({name} IS DISTINCT FROM new.{name}) AS {name}")
                for name in value_columns
            )
        )
        .select(
            *ESTABLISHMENT_KEY,
            matching_labels({name: F.col(name) for name in value_columns}).alias(
                "differing"
            ),
        )
    )
    is_removed = F.col("removed")
    in_extract = F.isnotnull("differing")
    change_type = (
        F.when(~in_extract & ~is_removed, "inserted")
        .when(in_extract & is_removed, "removed")
        .when(F.size("differing") > 0, "changed")
    )
    return (
        latest_updates.join(column_diffs, ESTABLISHMENT_KEY, "left")
        .withColumn("change", change_type)
        .where("change IS NOT NULL")
        .withColumn(
            "changed_columns", F.expr("IF(change = 'changed', differing, array())")
        )
        .select(*ESTABLISHMENT_KEY, "change", "changed_columns", "update_id")
    )
