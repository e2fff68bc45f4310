"""Refresh the gold fact table: fully when a release lands, incrementally when establishments change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import full_cnpj
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import lookup_join
from firmlake.plans.fact.build import (
    FACT_COLUMNS,
    MANAGED_TABLE,
    FactLookups,
    gold_table,
    publish_fact,
    registry_fact,
    registry_fact_build,
)
from firmlake.plans.landing.decisions import publish_landing_decisions
from firmlake.plans.silver.updates import get_latest_updates
from firmlake.sinks.published import PublishedTable
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import ESTABLISHMENT_COLUMNS, ESTABLISHMENT_KEY
from firmlake.workspace import materialize, resolve_output_folder


def gated_fact_refresh(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    managed_table: str = MANAGED_TABLE,
    format: str = "parquet",
) -> DataFrame:
    """Evaluate the landing gates for all runs, then rebuild the fact table if any run has stale folders.

    Writes the download plan and the gate messages. The fact table is built at most once, and is left
    unchanged if no gate passes. Errors propagate, and every write overwrites a whole table, so the job is
    safe to rerun. Returns one summary row with counts of the stored results.
    """
    output = resolve_output_folder(spark, output)
    plan_df, gates_df = publish_landing_decisions(spark, lake, output)
    outcome_dfs = [
        gates_df.selectExpr("IF(stale_folders > 0, 'go', 'no_go') AS kind"),
        plan_df.selectExpr("status AS kind"),
    ]
    if not gates_df.where("stale_folders > 0").isEmpty():
        outcome_dfs.append(
            registry_fact_build(spark, lake, output, managed_table, format).selectExpr(
                "'fact' AS kind"
            )
        )
    return union_by_name(*outcome_dfs).selectExpr(
        "count_if(kind IN ('go', 'no_go')) AS runs",
        "count_if(kind = 'go') AS go_runs",
        "count_if(kind = 'ready') AS ready_files",
        "count_if(kind = 'missing_link') AS missing_links",
        "count_if(kind = 'go') > 0 AS rebuilt",
        "IF(count_if(kind = 'go') > 0, count_if(kind = 'fact'), NULL) AS fact_rows",
    )


def fact_incremental_refresh(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    managed_table: str = MANAGED_TABLE,
    format: str = "parquet",
) -> DataFrame:
    """Apply the change feed to the gold and managed fact tables, with the same result as a full rebuild.

    Only changed establishments are rejoined; other rows are copied. If the gold table doesn't exist, it is first
    built from the extract. The feed holds all changes since the extract, so applying it is idempotent.
    Returns the rows read back from the gold table.
    """
    output = resolve_output_folder(spark, output)
    gold = gold_table(spark, output, format)
    if not gold.exists():
        gold.replace(registry_fact(spark, lake))
    return publish_fact(
        _rebuild_changed_rows(gold.read(), lake), output, managed_table, format
    )


def gold_republication(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    format: str = "orc",
    path: str | None = None,
) -> DataFrame:
    """Publish the fact table from the extract, overwrite it with the refreshed version, and report the differences.

    Both versions are written to ``path`` (by default the gold folder in ``output``) and read back as a consumer
    would, using only path and format. Rows are compared on all columns and counted by state and size class.
    """
    gold = (
        PublishedTable(spark, path, format)
        if path
        else gold_table(spark, resolve_output_folder(spark, output), format)
    )

    def snapshot_row_hashes(before: int, after: int) -> DataFrame:
        # Compare row hashes to keep the shuffle small. JSON encoding distinguishes null from an empty string.
        row_hash = F.unhex(F.sha2(F.to_json(F.array(*FACT_COLUMNS)), 256)).alias(
            "digest"
        )
        count_cols = F.lit(before).alias("before"), F.lit(after).alias("after")
        return materialize(
            gold.read().select("uf", "nm_porte_obs", row_hash, *count_cols)
        )

    gold.replace(registry_fact(spark, lake))
    before_df = snapshot_row_hashes(before=1, after=0)
    gold.replace(_rebuild_changed_rows(gold.read(), lake))
    return (
        union_by_name(before_df, snapshot_row_hashes(before=0, after=1))
        .groupBy("uf", "nm_porte_obs", "digest")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .groupBy("uf", "nm_porte_obs")
        .agg(
            F.expr("sum(before) AS rows_before"),
            F.expr("sum(after) AS rows_after"),
            F.expr("sum(greatest(after - before, 0)) AS rows_added"),
            F.expr("sum(greatest(before - after, 0)) AS rows_removed"),
        )
    )


def _rebuild_changed_rows(fact_df: DataFrame, lake: LakeOrPath) -> DataFrame:
    """Return the fact table with the rows of all changed establishments recomputed.

    Fact rows have the company key and a nullable CNPJ, but no establishment key. Rows are therefore deleted for
    every CNPJ a changed establishment has ever had, and unchanged establishments that share one are rejoined too.
    """
    spark = fact_df.sparkSession
    extract_df, updates_df = (
        read_table(spark, lake, name).withColumns(
            {
                "_key": F.array(*ESTABLISHMENT_KEY),
                "_number": F.array("cnpj_basico", full_cnpj()),
            }
        )
        for name in ("estabelecimentos", "estab_updates")
    )
    latest_updates_df = materialize(get_latest_updates(updates_df))
    superseded_df = lookup_join(
        extract_df, latest_updates_df.select("_key"), "_key", "left_semi"
    )
    stale_cnpjs_df = materialize(
        union_by_name(
            superseded_df.select("_number"), updates_df.select("_number")
        ).distinct()
    )
    affected_df = lookup_join(extract_df, stale_cnpjs_df, "_number", "left_semi")
    shared_cnpj_df = lookup_join(
        affected_df, latest_updates_df.select("_key"), "_key", "left_anti"
    )
    to_rebuild_df = materialize(
        union_by_name(shared_cnpj_df, latest_updates_df.where("NOT removed")).select(
            ESTABLISHMENT_COLUMNS
        )
    )
    unaffected_df = lookup_join(
        fact_df.withColumn("_number", F.array("nu_cnpj_raiz", "nu_cnpj")),
        stale_cnpjs_df,
        "_number",
        "left_anti",
    )
    return union_by_name(
        unaffected_df.drop("_number"),
        FactLookups.read(spark, lake).narrowed_to(to_rebuild_df).enrich(to_rebuild_df),
    )
