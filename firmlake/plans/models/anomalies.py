"""Anomaly detection for potential shell companies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.company_size import UNCLASSIFIED
from firmlake.functions.registry import (
    capital_amount,
    closing_date,
    contacts,
    is_active,
    opening_date,
)
from firmlake.operators.grouping import any_row, union_by_name
from firmlake.operators.joins import skew_join, drop_singleton_keys
from firmlake.operators.learning import log_bin
from firmlake.operators.ordered import OrderedGroups
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.operators.series import running_total
from firmlake.plans.fact.size_classes import distinct_classes
from firmlake.plans.network.ties import get_person_partners
from firmlake.plans.reports.lookalikes import address_columns
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import COMPANY_KEY
from firmlake.workspace import materialize

_SHARING_SIGNALS = (
    "companies_at_address",
    "companies_with_contact",
    "companies_of_partner",
)

# Maps each signal to its tail probability expression: the fraction of a company's peers that are at least as extreme.
SIGNALS = {
    "capital": "least(2 * as_low, 2 * as_high, 1)",
    **dict.fromkeys(_SHARING_SIGNALS, "as_high"),
    "life_days": "as_low",
}


def shell_company_scores(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Rank all companies for audit by an anomaly score computed relative to their size class.

    The signals are extreme capital, a short lifespan, and the number of companies sharing an address, contact
    or partner. Each contributes its negative log tail probability among peers (Li et al., "ECOD", 2022), so
    several anomalous signals outrank a single one. ``main_signal`` is the largest contributor.
    A high ``score`` flags a company for review; it does not prove that the company is a shell.
    """
    companies = materialize(_build_company_signals(spark, lake))
    surprisal_scores = materialize(_compute_surprisal_scores(companies))
    scored = companies
    for signal in SIGNALS:
        # Always small enough to broadcast: seven size classes times a few hundred log-scale bins.
        lookup = surprisal_scores.where(F.col("signal") == signal).selectExpr(
            "size_class", "band", f"surprise AS by_{signal}"
        )
        scored = scored.withColumn("band", _signal_bin(signal)).join(
            F.broadcast(lookup), ["size_class", "band"], "left"
        )
    top_signal = F.greatest(
        *(
            F.expr(f"struct(by_{signal} AS surprise, '{signal}' AS signal)")
            for signal in SIGNALS
        )
    )
    scored = scored.select(
        *companies.columns,
        F.expr(" + ".join(f"coalesce(by_{signal}, 0)" for signal in SIGNALS)).alias(
            "score"
        ),
        F.when(top_signal["surprise"] > 0, top_signal["signal"]).alias("main_signal"),
    )
    ranked = (
        OrderedGroups.of(scored, [], [F.desc("score"), *COMPANY_KEY])
        .with_position("rank")
        .rows()
    )
    return ranked.select(
        *COMPANY_KEY, "rank", "score", "main_signal", "size_class", *SIGNALS
    )


def _build_company_signals(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Build one row per registered company or establishment owner. Capital and lifespan are null if unknown."""
    establishments = read_table(spark, lake, "estabelecimentos")
    lifecycles = establishments.select(
        *COMPANY_KEY,
        opening_date().alias("opened"),
        closing_date().alias("closed"),
        is_active().alias("is_active"),
    )
    capital_amounts = read_table(spark, lake, "empresas").select(
        *COMPANY_KEY, capital_amount().alias("capital")
    )
    days_open = F.datediff(F.max("closed"), F.min("opened"))
    lifespan_days = F.when(~any_row(F.col("is_active")) & (days_open >= 0), days_open)
    size_classes = distinct_classes(spark, lake, "nm_porte_obs").groupBy(COMPANY_KEY)
    return (
        union_by_name(lifecycles, capital_amounts)
        .groupBy(COMPANY_KEY)
        .agg(F.max("capital").alias("capital"), lifespan_days.alias("life_days"))
        .join(
            size_classes.agg(F.min("nm_porte_obs").alias("size_class")),
            COMPANY_KEY,
            "left",
        )
        .join(
            _count_shared_attributes(
                ensure_scan_parallelism(establishments),
                read_table(spark, lake, "socios"),
            ),
            COMPANY_KEY,
            "left",
        )
        .fillna({"size_class": UNCLASSIFIED, **dict.fromkeys(_SHARING_SIGNALS, 1)})
    )


def _count_shared_attributes(
    establishments: DataFrame, partners: DataFrame
) -> DataFrame:
    """For each company with a shared attribute, count the companies at its most shared address, contact and partner."""
    addresses = establishments.withColumns(address_columns())
    attribute_dfs = (
        addresses.selectExpr(
            *COMPANY_KEY, "street || ',' || house_number || ',' || municipio AS trait"
        ),
        establishments.select(
            *COMPANY_KEY, F.explode(contacts()["contact"]).alias("trait")
        ),
        get_person_partners(partners).selectExpr(*COMPANY_KEY, "person AS trait"),
    )
    tagged_dfs = (
        df.withColumn("signal", F.lit(signal))
        for signal, df in zip(_SHARING_SIGNALS, attribute_dfs)
    )
    shared_attributes = materialize(
        drop_singleton_keys(
            materialize(union_by_name(*tagged_dfs)).dropna(), "signal", "trait"
        ).distinct()
    )
    return (
        skew_join(
            shared_attributes,
            shared_attributes.groupBy("signal", "trait").count(),
            ["signal", "trait"],
        )
        .groupBy(COMPANY_KEY)
        .agg(
            *(
                F.expr(f"max(IF(signal = '{signal}', count, 1)) AS {signal}")
                for signal in _SHARING_SIGNALS
            )
        )
    )


def _compute_surprisal_scores(companies: DataFrame) -> DataFrame:
    """Compute the surprisal (negative log tail probability) per size class, signal and bin."""
    peer_keys = ["size_class", "signal"]
    peer_window = Window.partitionBy(peer_keys)
    non_null_count = F.when(F.isnotnull("band"), F.col("count")).otherwise(0)
    lower_tail_count = running_total(non_null_count, peer_keys, "band")
    total_count = F.sum("count").over(peer_window)
    upper_tail_count = (
        F.sum(non_null_count).over(peer_window) - lower_tail_count + non_null_count
    )
    tail_probability = F.coalesce(
        *(
            F.when(F.col("signal") == signal, F.expr(tail_expr))
            for signal, tail_expr in SIGNALS.items()
        )
    )
    return (
        companies.unpivot(
            "size_class",
            [_signal_bin(signal).alias(signal) for signal in SIGNALS],
            "signal",
            "band",
        )
        .groupBy(*peer_keys, "band")
        .count()
        .withColumns(
            {
                "as_low": lower_tail_count / total_count,
                "as_high": upper_tail_count / total_count,
            }
        )
        .where("band IS NOT NULL")
        .select(*peer_keys, "band", F.log(1 / tail_probability).alias("surprise"))
    )


def _signal_bin(signal: str) -> Column:
    return log_bin(signal, per_decade=10)
