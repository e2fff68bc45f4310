"""Fact tables with exactly one row per establishment, safe to aggregate without double counting."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.company_size import size_columns
from firmlake.functions.registry import status_date
from firmlake.operators.grouping import greatest_per_key, latest_per_key, union_by_name
from firmlake.operators.joins import skew_join
from firmlake.plans.fact.build import FactLookups
from firmlake.plans.silver.loading import (
    LANDING_ORDER,
    archives_to_silver,
    read_loaded_records,
)
from firmlake.sinks.published import publish
from firmlake.sources.archives import read_archive_lines, parse_records
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.lookups import deduplicate_crosswalk
from firmlake.sources.schemas import COMPANY_KEY, ESTABLISHMENT_KEY
from firmlake.workspace import materialize, resolve_output_folder

# Business key columns of each landed table.
_KEYS = {
    "empresas": COMPANY_KEY,
    "estabelecimentos": ESTABLISHMENT_KEY,
    "socios": COMPANY_KEY,
    "simples": COMPANY_KEY,
}


def unique_establishment_fact(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Compute the fact table from deduplicated inputs, so that each establishment has a single row.

    Keeps the row with the latest status date per establishment. Ties and other duplicates are resolved by
    taking the greatest values, which is deterministic and prefers non-null values to nulls.
    """
    establishments_df = read_table(spark, lake, "estabelecimentos").select(
        status_date().alias("since"), "*"
    )
    lookups = FactLookups.read(spark, lake)
    return replace(
        lookups,
        empresas=greatest_per_key(lookups.empresas, COMPANY_KEY),
        simples=greatest_per_key(lookups.simples, COMPANY_KEY),
        mun_ibge=deduplicate_crosswalk(lookups.mun_ibge),
    ).enrich(materialize(greatest_per_key(establishments_df, ESTABLISHMENT_KEY)))


def landed_release_fact(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Load newly landed ZIP archives into silver, then publish a gold fact table from all loaded records.

    Later releases supersede earlier ones, so the latest record is kept for each establishment, company and
    tax option. A company's partners come from the latest date on which any landed for it. Records with
    a null key are quarantined. Returns the rows read back.
    """
    output = resolve_output_folder(spark, output)
    archives_to_silver(spark, lake, output)
    silver_dfs = {table: read_loaded_records(spark, output, table) for table in _KEYS}
    null_key_dfs = (
        df.where(F.concat(*_KEYS[table]).isNull()).select(
            F.lit(table).alias("target"), "archive_id", "line_no"
        )
        for table, df in silver_dfs.items()
    )
    publish(union_by_name(*null_key_dfs), f"{output}/silver/keyless_quarantine")

    partners_df = silver_dfs["socios"].withColumn("day", F.to_date("landed_at"))
    latest_dates_df = partners_df.groupBy(COMPANY_KEY).agg(F.max("day").alias("day"))
    lookups = FactLookups(
        empresas=_get_latest_records(silver_dfs["empresas"], "empresas"),
        socios=skew_join(
            partners_df, latest_dates_df, [*COMPANY_KEY, "day"], "left_semi"
        ),
        simples=_get_latest_records(silver_dfs["simples"], "simples"),
        mun_ibge=deduplicate_crosswalk(read_table(spark, lake, "mun_ibge")),
        municipios=read_table(spark, lake, "municipios"),
    )
    establishments_df = materialize(
        _get_latest_records(silver_dfs["estabelecimentos"], "estabelecimentos")
    )
    return publish(
        lookups.enrich(establishments_df), f"{output}/gold/landed_release_fact"
    )


def size_class_migration(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count companies by size class before and after applying the landed files to the extract.

    ``class_before`` is null for new companies. ``restated`` counts those with a landed company or tax record.
    """
    tables = ["empresas", "simples"]
    lines_df = materialize(
        read_archive_lines(read_table(spark, lake, "landed_archives"), tables)
    )

    def build_before_after(table: str) -> DataFrame:
        extract_df = greatest_per_key(read_table(spark, lake, table), COMPANY_KEY)
        before_df, landed_df = (
            df.select(
                *COMPANY_KEY,
                F.struct(*extract_df.columns[1:]).alias(f"{table}_{version}"),
            )
            for df, version in (
                (extract_df, "before"),
                (_get_latest_records(parse_records(lines_df, table), table), "landed"),
            )
        )
        joined_df = before_df.join(landed_df, COMPANY_KEY, "full")
        return joined_df.withColumn(
            f"{table}_after", F.coalesce(f"{table}_landed", f"{table}_before")
        )

    companies_df = build_before_after("empresas").join(
        build_before_after("simples"), COMPANY_KEY, "left"
    )
    for version in ("before", "after"):
        flattened_df = companies_df.select(
            "*", f"empresas_{version}.*", f"simples_{version}.*"
        )
        size_class = F.when(
            F.isnotnull(f"empresas_{version}"), size_columns()["nm_porte_obs"]
        )
        companies_df = flattened_df.select(
            *companies_df.columns, size_class.alias(f"class_{version}")
        )
    return companies_df.groupBy("class_before", "class_after").agg(
        F.expr("count(*) AS companies"),
        F.expr(
            "count_if(empresas_landed IS NOT NULL OR simples_landed IS NOT NULL) AS restated"
        ),
    )


def _get_latest_records(landed_df: DataFrame, table: str) -> DataFrame:
    return latest_per_key(
        landed_df.dropna(subset=_KEYS[table]), _KEYS[table], LANDING_ORDER
    ).drop(*LANDING_ORDER)
