"""Registry history, reconstructed from the extract and the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.dates import month_index, month_start
from firmlake.functions.registry import is_active
from firmlake.functions.text import is_digits
from firmlake.operators.grouping import latest_per_key, union_by_name
from firmlake.operators.joins import skew_join
from firmlake.operators.ordered import OrderedGroups
from firmlake.operators.series import fill_gaps, running_total
from firmlake.plans.silver.updates import UPDATE_ORDER
from firmlake.sinks.published import publish
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import ESTABLISHMENT_KEY
from firmlake.workspace import resolve_output_folder

# A change in any of these columns creates a new version in the history.
TRACKED_COLUMNS = ["situacao_cadastral", "municipio", "cod_cnae_fiscal_principal"]


def establishment_history(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each establishment's status, municipality and main activity.

    A version spans ``valid_from`` (null for the state in the extract) to ``valid_to`` (null while current).
    Updates that change no tracked column create no version; a delete closes the current version.
    """
    state = F.struct(*TRACKED_COLUMNS)
    updates = read_table(spark, lake, "estab_updates").select(
        *ESTABLISHMENT_KEY,
        F.col("changed_at").alias("valid_from"),
        "update_id",
        F.when(~F.col("removed"), state).alias("state"),
    )
    updated_keys = updates.select(ESTABLISHMENT_KEY).distinct()
    extract = read_table(spark, lake, "estabelecimentos")
    initial_states = extract.groupBy(ESTABLISHMENT_KEY).agg(F.max(state).alias("state"))

    # Most establishments never change, so only sort those with updates.
    timeline = union_by_name(
        initial_states.join(updated_keys, ESTABLISHMENT_KEY, "left_semi"),
        latest_per_key(updates, [*ESTABLISHMENT_KEY, "valid_from"], ["update_id"]).drop(
            "update_id"
        ),
    )
    versions = (
        OrderedGroups.of(timeline, ESTABLISHMENT_KEY, ["valid_from"])
        .with_previous("state_before", "state")
        .where("state IS DISTINCT FROM state_before")
        .with_next("valid_to", "valid_from")
        .where("state IS NOT NULL")
        .with_position("version")
        .rows()
    )
    unchanged = initial_states.join(
        updated_keys, ESTABLISHMENT_KEY, "left_anti"
    ).withColumn("version", F.lit(1))
    history = union_by_name(versions, unchanged).selectExpr(
        *ESTABLISHMENT_KEY,
        "int(version) AS version",
        "state.*",
        "valid_from",
        "valid_to",
    )
    return publish(
        history, f"{resolve_output_folder(spark, output)}/silver/establishment_history"
    )


def month_end_active_stock(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count active establishments per state at the end of every month covered by the change feed.

    To avoid building monthly snapshots, each active period emits +1 in the month it starts and -1 in
    the month it is superseded. The count is the running total of these deltas.
    """
    updates = read_table(spark, lake, "estab_updates").select(
        *ESTABLISHMENT_KEY,
        *UPDATE_ORDER,
        month_index("changed_at").alias("since"),
        "uf",
        (~F.col("removed") & is_active()).alias("is_active"),
    )
    first_month, last_month = (
        updates.select(agg_func("since")).scalar() for agg_func in (F.min, F.max)
    )

    month_end_updates = latest_per_key(
        updates, [*ESTABLISHMENT_KEY, "since"], UPDATE_ORDER
    )
    next_update_month = F.lead("since").over(
        Window.partitionBy(ESTABLISHMENT_KEY).orderBy("since")
    )
    update_periods = month_end_updates.withColumn("until", next_update_month).where(
        "is_active"
    )
    extract_periods = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active())
        .select(*ESTABLISHMENT_KEY, "uf")
        .distinct()
        .join(
            updates.groupBy(ESTABLISHMENT_KEY).agg(F.min("since").alias("until")),
            ESTABLISHMENT_KEY,
            "left",
        )
        .withColumn("since", first_month)
    )
    monthly_deltas = (
        union_by_name(extract_periods, update_periods)
        .selectExpr("uf", "stack(2, since, 1, until, -1) AS (month, change)")
        .where("month IS NOT NULL")
        .groupBy("uf", "month")
        .agg(F.sum("change").alias("change"))
    )
    return (
        fill_gaps(monthly_deltas, ["uf"], "month", last=last_month)
        .withColumn("active", running_total("change", ["uf"], "month"))
        .where("active > 0")
        .select(month_start(F.col("month")).alias("month"), "uf", "active")
    )


def relocation_flows(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count gross and net establishment moves between municipalities since the extract."""
    has_municipality_code = is_digits("municipio", 4)
    moves = get_value_changes(
        read_table(spark, lake, "estab_updates").where(has_municipality_code),
        read_table(spark, lake, "estabelecimentos").where(has_municipality_code),
        "municipio",
    )
    pair_window = Window.partitionBy(
        F.least("origin", "destination"), F.greatest("origin", "destination")
    )
    return (
        moves.where("old_value IS NOT NULL")
        .groupBy(
            F.col("old_value").alias("origin"), F.col("new_value").alias("destination")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(*ESTABLISHMENT_KEY).alias("establishments"),
        )
        .withColumn("net_moves", 2 * F.col("moves") - F.sum("moves").over(pair_window))
    )


def get_value_changes(updates: DataFrame, extract: DataFrame, column: str) -> DataFrame:
    """Return the updates that change ``column``, each with its ``old_value`` and ``new_value``.

    Deletes, null values and duplicate deliveries are skipped. An establishment's initial value is the
    maximum across its rows in the extract, or null if there is none.
    """
    events = (
        updates.where(f"NOT removed AND {column} IS NOT NULL")
        .selectExpr(
            "update_id", *ESTABLISHMENT_KEY, "changed_at", f"{column} AS new_value"
        )
        .distinct()
    )
    ordered = OrderedGroups.of(events, ESTABLISHMENT_KEY, UPDATE_ORDER)
    initial_values = (
        skew_join(
            extract,
            ordered.rows().select(ESTABLISHMENT_KEY).distinct(),
            ESTABLISHMENT_KEY,
            "left_semi",
        )
        .groupBy(ESTABLISHMENT_KEY)
        .agg(F.max(column).alias("initial"))
    )
    return (
        skew_join(
            ordered.with_previous("previous", "new_value").rows(),
            initial_values,
            ESTABLISHMENT_KEY,
            "left",
        )
        .selectExpr(
            "update_id",
            *ESTABLISHMENT_KEY,
            "changed_at",
            "coalesce(previous, initial) AS old_value",
            "new_value",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )
