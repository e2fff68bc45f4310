"""Reports on the economic activities of establishments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.registry import all_activities, division, is_active
from firmlake.operators.grouping import share_of_group, collect_sorted_set
from firmlake.operators.joins import lookup_join, skew_join
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.lookups import read_code_labels
from firmlake.sources.schemas import ESTABLISHMENT_KEY
from firmlake.workspace import materialize, materialize_with_metrics

# Chunk size for pair generation: the most codes of a basket that one task pairs with the subsequent codes.
CODES_PER_TASK = 128


def top_activities_by_municipality(
    spark: SparkSession, lake: LakeOrPath, top: int = 5
) -> DataFrame:
    """Rank each municipality's most common activities, main or secondary, among active establishments."""
    rank_window = Window.partitionBy("municipio").orderBy(
        F.desc("establishments"), "activity"
    )
    ranked = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active() & F.isnotnull("municipio"))
        .select(
            "municipio",
            *ESTABLISHMENT_KEY,
            F.posexplode(all_activities()).alias("place", "activity"),
        )
        .where("activity IS NOT NULL")
        .groupBy("municipio", "activity", *ESTABLISHMENT_KEY)
        .agg(F.expr("min(place) = 0 AS is_main"))
        .groupBy("municipio", "activity")
        .agg(
            F.expr("count(*) AS establishments"), F.expr("count_if(is_main) AS as_main")
        )
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top)
    )
    return lookup_join(
        ranked, read_code_labels(spark, lake, "cnae", "activity", "label"), "activity"
    ).select("municipio", "position", "activity", "label", "establishments", "as_main")


def location_quotients(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Compute the location quotient and market concentration of each sector in each municipality.

    ``quotient`` is a sector's local share of active establishments divided by its national share.
    ``concentration`` is the Herfindahl index of the companies' shares in the local sector.
    """
    local_sectors = materialize(
        sector_units(spark, lake)
        .groupBy("municipio", "division", "cnpj_basico")
        .count()
        .groupBy("municipio", "division")
        .agg(
            F.expr("sum(count) AS units"),
            F.expr("count(*) AS companies"),
            F.expr("sum(pow(count, 2)) / pow(sum(count), 2) AS concentration"),
        )
    )
    national_shares = (
        local_sectors.groupBy("division")
        .agg(F.sum("units").alias("units"))
        .select(
            "division",
            (F.col("units") / local_sectors.selectExpr("sum(units)").scalar()).alias(
                "national_share"
            ),
        )
    )
    quotient = share_of_group("units", "municipio") / F.col("national_share")
    # A division code has two digits, so the broadcast table has at most 100 rows.
    return local_sectors.join(F.broadcast(national_shares), "division").select(
        "municipio",
        "division",
        "units",
        "companies",
        quotient.alias("quotient"),
        "concentration",
    )


def activity_pairs(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Count activity co-occurrences within establishments; ``lift`` above 1 means more often than by chance.

    Codes are only paired within an establishment. Identical code sets are collapsed into one weighted basket.
    """
    baskets, max_basket_size = materialize_with_metrics(
        ensure_scan_parallelism(read_table(spark, lake, "estabelecimentos"))
        .select(*ESTABLISHMENT_KEY, F.explode(all_activities()).alias("activity"))
        .where("activity IS NOT NULL")
        .groupBy(ESTABLISHMENT_KEY)
        .agg(collect_sorted_set("activity").alias("activities"))
        .groupBy("activities")
        .agg(F.count("*").alias("weight")),
        "coalesce(max(size(activities)), 0)",
    )
    pairs = (
        generate_activity_pairs(baskets, max_basket_size)
        .groupBy("activity_a", "activity_b")
        .agg(F.sum("weight").alias("together"))
    )
    counts = (
        baskets.selectExpr("explode(activities) AS activity", "weight")
        .groupBy("activity")
        .agg(F.sum("weight"))
    )
    for side in "ab":
        pairs = skew_join(
            pairs, counts.toDF(f"activity_{side}", f"count_{side}"), f"activity_{side}"
        )
    return pairs.withColumn(
        "total", baskets.selectExpr("double(sum(weight))").scalar()
    ).selectExpr(
        "activity_a",
        "activity_b",
        "together",
        "count_a",
        "count_b",
        "together * total / (double(count_a) * count_b) AS lift",
    )


def generate_activity_pairs(baskets: DataFrame, max_basket_size: int) -> DataFrame:
    """Return all pairs in each ``activities`` array, with its ``weight``. Large arrays are chunked across tasks."""
    chunks = baskets.selectExpr(
        "*", f"explode(sequence(1, size(activities), {CODES_PER_TASK})) AS start"
    )
    if max_basket_size > CODES_PER_TASK:
        # Set the partition count explicitly, because AQE sizes tasks by their input and not their output.
        num_partitions = int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        is_large = F.size("activities") > CODES_PER_TASK
        chunks = chunks.where(~is_large).union(
            chunks.where(is_large).repartition(num_partitions)
        )
    exploded = chunks.selectExpr(
        "*",
        f"posexplode(slice(activities, start, {CODES_PER_TASK})) AS (place, activity_a)",
    )
    subsequent_codes_expr = "slice(activities, start + place + 1, size(activities))"
    return exploded.selectExpr(
        "weight", "activity_a", f"explode({subsequent_codes_expr}) AS activity_b"
    )


def sector_units(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Return one row per active establishment and non-null combination of ``municipio`` and ``division``."""
    return (
        read_table(spark, lake, "estabelecimentos")
        .where(is_active())
        .select(*ESTABLISHMENT_KEY, "municipio", division().alias("division"))
        .where("municipio IS NOT NULL AND division IS NOT NULL")
        .distinct()
    )
