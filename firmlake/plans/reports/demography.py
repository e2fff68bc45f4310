"""Business demography reports: openings, survival, closures and tax regime membership."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.dates import (
    EXTRACT_DATE,
    month_index,
    month_start,
    parse_registry_date,
)
from firmlake.functions.registry import (
    CLOSED,
    closing_date,
    has_status,
    opening_date,
    status_date,
)
from firmlake.operators.grouping import share_of_group
from firmlake.operators.joins import lookup_join
from firmlake.operators.series import fill_gaps, running_total
from firmlake.plans.fact.size_classes import with_observed_class
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.lookups import read_code_labels
from firmlake.sources.schemas import ESTABLISHMENT_KEY

SURVIVAL_YEARS = [1, 3, 5]
TAX_REGIMES = ["simples", "mei"]


def openings_closures_monthly(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count monthly openings and closures per state up to the extract date, with a running net total."""

    def month_index_up_to_extract(date_col: Column) -> Column:
        return month_index(F.when(date_col <= EXTRACT_DATE, date_col))

    monthly_counts = (
        read_table(spark, lake, "estabelecimentos")
        .withColumns({"opened": opening_date(), "closed": closing_date()})
        .groupBy("uf", *ESTABLISHMENT_KEY)
        .agg(
            F.min(month_index_up_to_extract(F.col("opened"))).alias("opened_in"),
            F.max(month_index_up_to_extract(F.col("closed"))).alias("closed_in"),
        )
        .selectExpr(
            "uf", "stack(2, opened_in, true, closed_in, false) AS (month, is_opening)"
        )
        .where("month IS NOT NULL")
        .groupBy("uf", "month")
        .agg(
            F.expr("count_if(is_opening) AS opened"),
            F.expr("count_if(NOT is_opening) AS closed"),
        )
    )
    return (
        fill_gaps(monthly_counts, ["uf"], "month")
        .withColumn(
            "balance", running_total(F.col("opened") - F.col("closed"), ["uf"], "month")
        )
        .withColumn("month", month_start(F.col("month")))
    )


def cohort_survival(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Compute one-, three- and five-year establishment survival rates by opening year and size class.

    An establishment is included in a horizon only if that anniversary is on or before the extract date.
    """
    lifespans = (
        read_table(spark, lake, "estabelecimentos")
        .groupBy(ESTABLISHMENT_KEY)
        .agg(
            F.min(opening_date()).alias("opened"), F.max(closing_date()).alias("closed")
        )
    )
    return (
        with_observed_class(spark, lake, lifespans)
        .withColumn("years", F.explode(F.lit(SURVIVAL_YEARS)))
        .withColumn("anniversary", F.add_months("opened", F.col("years") * 12))
        .where(F.col("anniversary") <= EXTRACT_DATE)
        .groupBy(F.year("opened").alias("cohort"), "nm_porte_obs", "years")
        .agg(
            F.expr("count(*) AS observed"),
            F.expr("count_if(closed IS NULL OR closed > anniversary) AS survived"),
        )
        .withColumn("rate", F.col("survived") / F.col("observed"))
    )


def closure_reasons(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count establishment closures by year and reason, with the median lifespan in days.

    The median is exact. It is computed from a histogram of whole days, so no task holds all of a group's closures.
    """
    group_keys = ["year", "reason"]
    histogram = (
        read_table(spark, lake, "estabelecimentos")
        .where(has_status(CLOSED))
        .select(
            *ESTABLISHMENT_KEY,
            opening_date().alias("opened"),
            status_date().alias("closed"),
            F.col("cod_motivo_situacao_cadastral").alias("reason"),
        )
        .distinct()
        .groupBy(
            F.year("closed").alias("year"),
            "reason",
            F.datediff("closed", "opened").alias("days"),
        )
        .count()
        .where("days >= 0")
    )
    reason_stats = (
        histogram.withColumns(
            {
                "reached": running_total("count", group_keys, "days"),
                "total": F.sum("count").over(Window.partitionBy(group_keys)),
            }
        )
        .groupBy(group_keys)
        .agg(
            F.expr("sum(count) AS closures"),
            F.expr("min(days) FILTER (WHERE 2 * reached >= total) AS lower_middle"),
            F.expr("min(days) FILTER (WHERE 2 * reached > total) AS upper_middle"),
        )
        .withColumn("share", share_of_group("closures", "year"))
    )
    return lookup_join(
        reason_stats,
        read_code_labels(spark, lake, "motivo", "reason", "label"),
        "reason",
    ).selectExpr(
        *group_keys,
        "label",
        "closures",
        "share",
        "(lower_middle + upper_middle) / 2 AS median_days",
    )


def tax_regime_membership(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count the companies that entered and exited each tax regime per year, and its members at year end.

    A company is a member while it has at least one open membership period, so overlapping periods count once.
    """
    membership_periods = (
        F.struct(
            F.lit(regime).alias("regime"),
            parse_registry_date(f"dt_opcao_{regime}").alias("joined"),
            parse_registry_date(f"dt_exclusao_{regime}").alias("excluded"),
        )
        for regime in TAX_REGIMES
    )
    membership_key = ["regime", "cnpj_basico"]
    yearly_counts = (
        read_table(spark, lake, "simples")
        .select("cnpj_basico", F.inline(F.array(*membership_periods)))
        .where("joined <= coalesce(excluded, joined)")
        .selectExpr(
            *membership_key,
            "stack(2, year(joined), 1, year(excluded), -1) AS (year, step)",
        )
        .where("year IS NOT NULL")
        .groupBy(*membership_key, "year")
        .agg(
            F.expr("sum(step) AS net"),
            F.expr("max(step) = 1 AS entered"),
            F.expr("min(step) = -1 AS exited"),
        )
        .withColumn("open_spells", running_total("net", membership_key, "year"))
        .groupBy("regime", "year")
        .agg(
            F.expr("count_if(entered) AS entered"),
            F.expr("count_if(exited) AS exited"),
            F.expr(
                "count_if(open_spells > 0) - count_if(open_spells - net > 0) AS growth"
            ),
        )
    )
    series = fill_gaps(yearly_counts, ["regime"], "year", last=F.lit(EXTRACT_DATE.year))
    return series.withColumn(
        "members", running_total("growth", ["regime"], "year")
    ).drop("growth")
