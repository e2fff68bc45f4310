"""Monthly forecast of company openings."""

from itertools import accumulate, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import EXTRACT_DATE
from firmlake.functions.registry import is_head_office, opening_date
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.workspace import materialize

# Exponential decay: the weight of each year relative to the following year.
_DECAY_FACTOR = 0.8

# History starts at the first year with at least this share of a typical year's openings. Earlier dates are outliers.
_MIN_SIGNIFICANT_SHARE = 0.1


def openings_forecast(
    spark: SparkSession, lake: LakeOrPath, year: int = EXTRACT_DATE.year
) -> DataFrame:
    """Forecast monthly company openings per state for ``year``, using only data from earlier years.

    ``actual`` and ``last_year`` are included for evaluation. Monthly counts for a single state are
    too noisy, so growth and seasonality are pooled across all states and only the level is
    estimated per state.
    """
    monthly_openings = materialize(
        read_table(spark, lake, "estabelecimentos")
        .where(is_head_office() & F.isnotnull("uf"))
        .withColumn("opened", opening_date())
        .groupBy(
            "uf",
            (year - F.year("opened")).alias("age"),
            F.month("opened").alias("season"),
        )
        .agg(F.count_distinct("cnpj_basico").alias("openings"))
        .withColumn("weighted", F.col("openings") * F.pow(F.lit(_DECAY_FACTOR), "age"))
    )
    history = monthly_openings.where("age > 0")
    # Safe to collect: there is one row per year, and years have only four digits.
    totals = dict(history.groupBy("age").sum("openings").collect())
    num_years = _count_complete_years(totals)
    adjusted_decay = _DECAY_FACTOR / _estimate_growth_factor(
        {age: total for age, total in totals.items() if age <= num_years}
    )
    # Normalization term: the weighted historical openings of a state whose level in the forecast year is 1.
    exposure = sum(adjusted_decay**age for age in range(1, num_years + 1))
    # Laplace (add-one) smoothing keeps the monthly shares defined when data is sparse.
    seasonal_share_exprs = (
        f"(sum(IF(season = {month}, weighted, 0)) + 1) / (sum(weighted) + 12)"
        for month in range(1, 13)
    )
    forecasts = (
        history.groupBy("uf")
        .agg(F.expr(f"sum(IF(age <= {num_years}, weighted, 0)) / {exposure}D AS level"))
        .withColumn(
            "shares",
            history.selectExpr(f"array({', '.join(seasonal_share_exprs)})").scalar(),
        )
        .selectExpr("uf", "level", "posexplode(shares) AS (place, share)")
        .selectExpr("uf", "place + 1 AS season", "level * share AS forecast")
    )
    observed = monthly_openings.groupBy("uf", "season").agg(
        F.expr("sum(IF(age = 0, openings, 0)) AS actual"),
        F.expr("sum(IF(age = 1, openings, 0)) AS last_year"),
    )
    return forecasts.join(observed, ["uf", "season"], "left").selectExpr(
        "uf",
        f"make_date({year}, season, 1) AS month",
        "coalesce(actual, 0) AS actual",
        "coalesce(last_year, 0) AS last_year",
        "forecast",
    )


def _count_complete_years(totals: dict[int, int]) -> int:
    """Count the reliable years of history, given openings by age. The earliest may be partial and is excluded."""
    weights = {age: total * _DECAY_FACTOR**age for age, total in totals.items()}
    weighted_mean = sum(totals[age] * weight for age, weight in weights.items()) / (
        sum(weights.values()) or 1
    )
    return (
        max(
            [
                2,
                *(
                    age
                    for age, total in totals.items()
                    if total >= _MIN_SIGNIFICANT_SHARE * weighted_mean
                ),
            ]
        )
        - 1
    )


def _estimate_growth_factor(totals: dict[int, int]) -> float:
    """Estimate annual growth as the weighted median over all year pairs (Theil-Sen), which is robust to outliers."""
    pairwise_factors = sorted(
        (
            (totals[newer_age] / totals[older_age]) ** (1 / (older_age - newer_age)),
            _DECAY_FACTOR**older_age * min(totals[newer_age], totals[older_age]),
        )
        for newer_age, older_age in combinations(sorted(totals), 2)
    )
    cum_weights = list(accumulate(weight for _, weight in pairwise_factors))
    return next(
        (
            factor
            for (factor, _), cum_weight in zip(pairwise_factors, cum_weights)
            if 2 * cum_weight >= cum_weights[-1]
        ),
        1.0,
    )
