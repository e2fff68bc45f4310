"""Human-readable establishment export for state-level users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import null_unless_matches
from firmlake.operators.joins import decode_arrays, lookup_join
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.sinks.published import publish
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.lookups import read_code_labels, read_municipality_names
from firmlake.workspace import resolve_output_folder

UNKNOWN_STATE = "UNKNOWN"


def labelled_state_export(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Publish establishments with codes replaced by labels, partitioned by state.

    Unknown codes become null, except in secondary activities, where they are dropped. Returns the rows read back.
    """
    establishments_df = ensure_scan_parallelism(
        read_table(spark, lake, "estabelecimentos")
    ).withColumns(
        {
            "state": F.coalesce(
                null_unless_matches("uf", "[A-Z]{2}"), F.lit(UNKNOWN_STATE)
            ),
            "secondary_activities": F.transform(
                F.split("cod_cnae_fiscal_secundaria", ","), lambda code: F.trim(code)
            ),
        }
    )
    activities_df = read_code_labels(
        spark, lake, "cnae", "cod_cnae_fiscal_principal", "main_activity"
    )
    reasons_df = read_code_labels(
        spark, lake, "motivo", "cod_motivo_situacao_cadastral", "status_reason"
    )
    for labels_df in (
        read_municipality_names(spark, lake, "municipality"),
        activities_df,
        reasons_df,
    ):
        establishments_df = lookup_join(
            establishments_df, labels_df, on=labels_df.columns[0]
        )
    establishments_df = establishments_df.select(
        "cnpj_basico",
        "cnpj_ordem",
        "state",
        "situacao_cadastral",
        "municipality",
        "main_activity",
        "status_reason",
        "secondary_activities",
    )
    # Rebalancing gives a small state one file and splits a large one over many tasks.
    export_df = decode_arrays(
        establishments_df, "secondary_activities", activities_df
    ).hint("rebalance", "state")
    return publish(
        export_df,
        f"{resolve_output_folder(spark, output)}/gold/state_export",
        ["state"],
        format,
    )
