"""Detection of businesses that close and reopen under a new CNPJ."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.registry import closing_date, is_head_office, opening_date
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import skew_join
from firmlake.operators.overlaps import union_sizes
from firmlake.plans.network.ties import get_linking_person_edges
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.workspace import materialize

# A venture is keyed by person and trade, where trade is a struct of municipality and main activity.
_VENTURE_KEY = ["person", "trade"]


def successor_companies(
    spark: SparkSession, lake: LakeOrPath, max_gap_days: int = 365
) -> DataFrame:
    """Flag the companies opened soon after a partner closed another in the same municipality and activity.

    Returns each company's number of ``predecessors``, its nearest predecessor in time, and that gap in days.

    To avoid a pairwise company join, openings are grouped by venture and day into an ``occasion``. A closure
    then matches at most one group per day of the gap, regardless of how many companies the venture has.
    """
    events = materialize(_build_venture_events(spark, lake))
    openings = events.where("is_opening").selectExpr(
        "company", "struct(person, trade, day) AS occasion"
    )

    bin_size_days = max_gap_days + 1
    closure_bin = f"floor(closed / {bin_size_days})"
    opening_groups = (
        openings.select("occasion").distinct().selectExpr("occasion", "occasion.*")
    )
    closures = events.where("NOT is_opening").selectExpr(
        *_VENTURE_KEY, "company AS predecessor", "day AS closed"
    )
    candidates = materialize(
        skew_join(
            closures.selectExpr(
                "*", f"explode(array({closure_bin}, {closure_bin} + 1)) AS period"
            ),
            opening_groups.selectExpr("*", f"floor(day / {bin_size_days}) AS period"),
            [*_VENTURE_KEY, "period"],
        )
        .where(f"day - closed BETWEEN 0 AND {max_gap_days}")
        .groupBy("occasion", "predecessor")
        .agg(F.expr("min(day - closed) AS gap_days"))
    )

    # A company can match its own closure, so keep the second-closest candidate as a fallback.
    closest_agg = F.min(F.struct("gap_days", "predecessor")).alias("closest")
    closest = (
        candidates.groupBy("occasion").agg(closest_agg).select("occasion", "closest.*")
    )
    remaining_candidates = skew_join(
        candidates, closest, ["occasion", "predecessor"], "left_anti"
    )
    second_closest = (
        remaining_candidates.groupBy("occasion")
        .agg(closest_agg)
        .select("occasion", "closest.*")
    )
    nearest_predecessors = (
        skew_join(openings, closest.union(second_closest), "occasion")
        .where("company <> predecessor")
        .groupBy("company")
        .agg(closest_agg)
    )

    prior_closures = candidates.select("occasion", "predecessor")
    match_counts = union_sizes(
        openings.toDF("owner", "set"), prior_closures.toDF("set", "item")
    ).toDF("company", "found")
    self_matches = openings.join(
        prior_closures.toDF("occasion", "company"), ["occasion", "company"], "left_semi"
    )
    return (
        nearest_predecessors.join(match_counts, "company")
        .join(
            self_matches.selectExpr("company", "1 AS itself").distinct(),
            "company",
            "left",
        )
        .selectExpr(
            "company AS cnpj_basico",
            "found - coalesce(itself, 0) AS predecessors",
            "closest.predecessor AS nearest_predecessor",
            "closest.gap_days",
        )
    )


def _build_venture_events(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Return head office openings and closures, once per partner who may have another company in the same ``trade``.

    Joining all of a company's partners to all of its trades causes a row explosion when it has many of
    both, so each person's largest company (by event count) is limited to the trades of their other companies.
    """
    person_edges = materialize(
        get_linking_person_edges(read_table(spark, lake, "socios"))
    )
    head_offices = read_table(spark, lake, "estabelecimentos").where(is_head_office())
    events = materialize(
        skew_join(
            head_offices,
            person_edges.selectExpr("company AS cnpj_basico").distinct(),
            "cnpj_basico",
            "left_semi",
        )
        .where("municipio <> '' AND cod_cnae_fiscal_principal <> ''")
        .withColumns(
            {
                "opened": F.unix_date(opening_date()),
                "closed": F.unix_date(closing_date()),
            }
        )
        .selectExpr(
            "cnpj_basico AS company",
            "struct(municipio, cod_cnae_fiscal_principal) AS trade",
            "stack(2, true, opened, false, closed) AS (is_opening, day)",
        )
        .where("day IS NOT NULL")
        .distinct()
    )
    person_companies = skew_join(
        person_edges, events.groupBy("company").count(), "company"
    )
    largest_companies = (
        person_companies.groupBy("person")
        .agg(
            F.expr("max(struct(count, company)).company AS largest"),
            F.expr("count(*) AS companies"),
        )
        .where("companies > 1")
    )
    other_companies = (
        skew_join(person_companies, largest_companies, "person")
        .where("company <> largest")
        .select("person", "company", "largest")
    )
    other_events = materialize(skew_join(other_companies, events, "company"))
    lookup_keys = other_events.selectExpr(
        *_VENTURE_KEY, "largest AS company"
    ).distinct()
    return union_by_name(
        other_events.drop("largest"),
        skew_join(lookup_keys, events, ["company", "trade"]),
    )
