"""Reports on the geographic distribution of establishments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.registry import division, is_active, is_branch, is_head_office
from firmlake.operators.grouping import any_row, share_of_group, union_by_name
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import COMPANY_KEY, ESTABLISHMENT_KEY

_HIERARCHY = ["uf", "municipio", "division"]


def geography_sector_rollup(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count establishments and companies overall (level 0), by state (1), municipality (2) and sector (3).

    Distinct counts are not additive, so within each rollup group an establishment or company is counted in just
    one leaf group. Only the pre-aggregated leaf totals are then exploded across levels, not the input rows.
    """
    df = read_table(spark, lake, "estabelecimentos").withColumn("division", division())
    establishments = (
        df.groupBy(*ESTABLISHMENT_KEY, *_HIERARCHY)
        .agg(any_row(is_active()).alias("is_active"))
        .select(
            *_HIERARCHY,
            _first_occurrence_level(ESTABLISHMENT_KEY, F.lit(True)).alias(
                "establishments"
            ),
            _first_occurrence_level(ESTABLISHMENT_KEY, F.col("is_active")).alias(
                "active"
            ),
        )
    )
    companies = (
        df.select(*COMPANY_KEY, *_HIERARCHY)
        .distinct()
        .select(
            *_HIERARCHY,
            _first_occurrence_level(COMPANY_KEY, F.lit(True)).alias("companies"),
        )
    )
    measures = ["establishments", "active", "companies"]
    level = F.col("level")
    return (
        union_by_name(establishments, companies)
        .groupBy(*_HIERARCHY, *measures)
        .count()
        .selectExpr("*", f"explode(sequence(0, {len(_HIERARCHY)})) AS level")
        .groupBy(
            "level",
            *(
                F.when(level > depth, F.col(name)).alias(name)
                for depth, name in enumerate(_HIERARCHY)
            ),
        )
        .agg(
            *(
                F.expr(f"sum(IF({name} <= level, count, 0)) AS {name}")
                for name in measures
            )
        )
    )


def interstate_branch_flows(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count active branches by head office state and branch state.

    ``home_uf`` is the state of the company's first head office, or null if it has none.
    """
    establishments = read_table(spark, lake, "estabelecimentos")
    head_office_states = (
        establishments.where(is_head_office() & F.isnotnull("uf"))
        .groupBy(COMPANY_KEY)
        .agg(F.expr("min(struct(cnpj_ordem, uf)).uf AS home_uf"))
    )
    return (
        establishments.where(is_branch() & is_active())
        .groupBy(*COMPANY_KEY, F.col("uf").alias("branch_uf"))
        .agg(F.count_distinct("cnpj_ordem").alias("branches"))
        .join(head_office_states, COMPANY_KEY, "left")
        .groupBy("home_uf", "branch_uf")
        .agg(F.sum("branches").alias("branches"), F.count("*").alias("companies"))
        .withColumn("share", share_of_group("branches", "branch_uf"))
    )


def _first_occurrence_level(key_columns: Sequence[str], condition: Column) -> Column:
    """Return the coarsest rollup level at which a row is the first occurrence of its key in its group.

    Rows not matching ``condition`` are ignored and get null. A key must have at most one row per leaf group.
    """
    window = (
        Window.partitionBy(*key_columns)
        .orderBy(*_HIERARCHY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_group = F.last(
        F.when(condition, F.struct(*_HIERARCHY)), ignorenulls=True
    ).over(window)
    level = F.when(previous_group.isNull(), 0)
    for depth, name in enumerate(_HIERARCHY[:-1], 1):
        level = level.when(~previous_group[name].eqNullSafe(F.col(name)), depth)
    return F.when(condition, level.otherwise(len(_HIERARCHY)))
