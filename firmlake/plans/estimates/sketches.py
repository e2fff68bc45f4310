"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import capital_amount, contacts, division, is_active
from firmlake.operators.joins import skew_join
from firmlake.plans.network.ties import get_person_partners
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import COMPANY_KEY

# HyperLogLog with 2^13 registers: a standard error of 1.2%.
HLL_LOG_REGISTERS = 13

# KLL items per level. Results are exact up to this size; beyond it, rank error is within 0.04% at 99% confidence.
KLL_ITEMS = 8192
CAPITAL_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A frequent-items sketch with this many counters overestimates a count by at most 0.022% of the total.
CONTACT_COUNTERS = 12_000
FREQUENT_CONTACT_ONE_IN = 1000

# For low-cardinality grouping keys, sketches are pre-merged in this many buckets so no single task merges them all.
_MERGE_BUCKETS = 128


def approx_distinct_partners(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Estimate the number of distinct individuals who are partners in active businesses.

    Counts are rolled up overall (level 0), by state (1), and by state and sector (2). Partners are aggregated
    into one sketch per company before the join to establishments, which avoids a many-to-many fan-out.
    The totals are unions of the sector sketches.
    """
    partner_sketches_df = (
        get_person_partners(read_table(spark, lake, "socios"))
        .groupBy(COMPANY_KEY)
        .agg(F.hll_sketch_agg("person", HLL_LOG_REGISTERS).alias("people"))
    )
    company_segments_df = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active())
        .select(*COMPANY_KEY, "uf", division().alias("division"))
        .distinct()
    )
    return (
        skew_join(company_segments_df, partner_sketches_df, COMPANY_KEY)
        .groupBy("uf", "division")
        .agg(F.hll_union_agg("people").alias("people"))
        .rollup("uf", "division")
        .agg(
            F.expr("2 - bit_count(grouping_id()) AS level"),
            F.expr("hll_sketch_estimate(hll_union_agg(people)) AS persons"),
        )
        .select("level", "uf", "division", "persons")
    )


def approx_capital_quantiles(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of declared capital, by legal form and declared size.

    The sketch stores integer cents, so every estimate is exactly an amount that some company declared.
    """
    group_cols = ["natureza_juridica", "porte_da_empresa"]
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS DECIMAL(18, 2)) AS {name}"
        for name, rank in CAPITAL_QUANTILES.items()
    )
    return (
        read_table(spark, lake, "empresas")
        .select(
            *COMPANY_KEY,
            *group_cols,
            (capital_amount() * 100).cast("long").alias("cents"),
        )
        .where("cents IS NOT NULL")
        .distinct()
        .withColumn("lot", _merge_bucket())
        .groupBy(*group_cols, "lot")
        .agg(F.kll_sketch_agg_bigint("cents", KLL_ITEMS).alias("sketch"))
        .groupBy(group_cols)
        .agg(F.kll_merge_agg_bigint("sketch", KLL_ITEMS).alias("sketch"))
        .selectExpr(
            *group_cols, "kll_sketch_get_n_bigint(sketch) AS amounts", *quantile_exprs
        )
    )


def approx_frequent_contacts(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Find phone numbers and emails that make up at least 0.1% of their contact type, usually those of accountants.

    Runs in one pass and shuffles only sketches. An exact count would shuffle every contact, most of them unique.
    """
    return (
        read_table(spark, lake, "estabelecimentos")
        .select(F.inline(contacts()))
        .where("contact IS NOT NULL")
        .withColumn("lot", _merge_bucket())
        .groupBy("kind", "lot")
        .agg(
            F.expr(f"approx_top_k_accumulate(contact, {CONTACT_COUNTERS}) AS sketch"),
            F.expr("count(*) AS total"),
        )
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {CONTACT_COUNTERS}) AS sketch"),
            F.expr("sum(total) AS total"),
        )
        .selectExpr(
            "kind",
            "total",
            f"inline(approx_top_k_estimate(sketch, {CONTACT_COUNTERS}))",
        )
        .where(f"count > 1 AND count * {FREQUENT_CONTACT_ONE_IN} >= total")
        .selectExpr("kind", "item AS contact", "count AS occurrences")
    )


def _merge_bucket() -> Column:
    return F.spark_partition_id() % _MERGE_BUCKETS
