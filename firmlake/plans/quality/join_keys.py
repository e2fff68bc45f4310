"""Coverage and fan-out checks for the fact table's lookup joins, computed from row counts per join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import lookup_join, skew_join, drop_singleton_keys
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import ESTABLISHMENT_KEY
from firmlake.workspace import materialize

# Maps each establishment join column to its lookup tables and their key columns.
LOOKUPS = {
    "cnpj_basico": {
        "empresas": "cnpj_basico",
        "socios": "cnpj_basico",
        "simples": "cnpj_basico",
    },
    "municipio": {"mun_ibge": "cd_reg", "municipios": "cod"},
}


def duplicate_join_keys(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find duplicate lookup keys that cause join fan-out, and count the establishment rows each affects.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """

    def read_keyed_rows(join_col: str, table_name: str, key_col: str) -> DataFrame:
        return read_table(spark, lake, table_name).selectExpr(
            f"'{join_col}' AS joined_on",
            f"'{table_name}' AS table_name",
            f"{key_col} AS join_key",
            "array(*) AS content",
        )

    lookup_rows = union_by_name(
        *(
            read_keyed_rows(join_col, *lookup)
            for join_col in LOOKUPS
            for lookup in _get_fanout_lookups(join_col).items()
        )
    )
    key_cols = ["joined_on", "join_key"]
    duplicate_keys = materialize(
        drop_singleton_keys(lookup_rows.dropna(), "table_name", "join_key")
        .groupBy("table_name", *key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("content").alias("distinct_rows"),
        )
        .where("row_count > 1")
    )
    establishment_keys = read_table(spark, lake, "estabelecimentos").unpivot(
        [], list(LOOKUPS), *key_cols
    )
    affected_counts = (
        skew_join(establishment_keys, duplicate_keys, key_cols, "left_semi")
        .groupBy(key_cols)
        .count()
    )
    return duplicate_keys.join(affected_counts, key_cols, "left").selectExpr(
        "table_name",
        "join_key",
        "row_count",
        "distinct_rows",
        "coalesce(count, 0) AS establishment_rows",
    )


def join_coverage(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count matched and unmatched establishment rows, and missing and unused keys, for each lookup table."""
    establishments = read_table(spark, lake, "estabelecimentos")

    def compute_coverage(join_col: str) -> DataFrame:
        lookup_keys = {
            name: read_table(spark, lake, name).select(key)
            for name, key in LOOKUPS[join_col].items()
        }
        key_counts = _count_rows_per_key(
            {"wanted": establishments.select(join_col), **lookup_keys}
        )
        metric_exprs = (
            f"""struct(
                '{name}' AS table_name,
                coalesce(sum(wanted) FILTER (WHERE {name} > 0 AND key IS NOT NULL), 0) AS matched_rows,
                coalesce(sum(wanted) FILTER (WHERE {name} = 0 OR key IS NULL), 0) AS unmatched_rows,
                count(key) FILTER (WHERE wanted > 0 AND {name} = 0) AS missing_keys,
                count(key) FILTER (WHERE wanted = 0 AND {name} > 0) AS unused_keys)"""
            for name in lookup_keys
        )
        return key_counts.agg(
            F.array(*map(F.expr, metric_exprs)).alias("lookups")
        ).select(F.inline("lookups"))

    return union_by_name(*map(compute_coverage, LOOKUPS))


def fact_row_reconciliation(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Compute the fact table's row count without building it, and reconcile it with the establishment rows.

    Each establishment row's fan-out factor is the product of its match counts across the lookup tables.
    """

    def compute_fanout(join_col: str) -> DataFrame:
        lookup_keys = {
            name: read_table(spark, lake, name).select(key)
            for name, key in _get_fanout_lookups(join_col).items()
        }
        fanout_expr = " * ".join(f"greatest({name}, 1)" for name in lookup_keys)
        return (
            _count_rows_per_key(lookup_keys)
            .where(f"{fanout_expr} > 1")
            .selectExpr(f"key AS {join_col}", f"{fanout_expr} AS by_{join_col}")
        )

    with_company_fanout = skew_join(
        read_table(spark, lake, "estabelecimentos"),
        compute_fanout("cnpj_basico"),
        "cnpj_basico",
        "left",
    )
    return (
        lookup_join(with_company_fanout, compute_fanout("municipio"), "municipio")
        .withColumn(
            "factor", F.expr("coalesce(by_cnpj_basico, 1) * coalesce(by_municipio, 1)")
        )
        .selectExpr(
            "count(*) AS source_rows",
            f"count(DISTINCT {', '.join(ESTABLISHMENT_KEY)}) AS establishments",
            "coalesce(sum(factor), 0) AS fact_rows",
            "count_if(factor > 1) AS multiplied_rows",
            "coalesce(max(factor), 0) AS max_factor",
            "coalesce(sum(IF(cnpj_dv IS NULL, factor, 0)), 0) AS null_cnpj_rows",
        )
    )


def _get_fanout_lookups(join_col: str) -> dict[str, str]:
    """Return the lookups that can fan out. Excludes partners, which are reduced to one row per company before joining."""
    return {name: key for name, key in LOOKUPS[join_col].items() if name != "socios"}


def _count_rows_per_key(key_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return one row per ``key`` with its row count in each single-column DataFrame, using a single shuffle."""
    tagged_keys = union_by_name(
        *(
            df.toDF("key").withColumn("origin", F.lit(name))
            for name, df in key_dfs.items()
        )
    )
    return tagged_keys.groupBy("key").agg(
        *(F.count_if(F.col("origin") == name).alias(name) for name in key_dfs)
    )
