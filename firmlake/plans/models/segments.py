"""Clustering of municipalities by sector mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.learning import k_means
from firmlake.plans.reports.activities import sector_units
from firmlake.sources.lake import LakeOrPath
from firmlake.workspace import materialize


def municipality_segments(
    spark: SparkSession, lake: LakeOrPath, segments: int = 6
) -> DataFrame:
    """Cluster municipalities into segments with a similar sector mix using k-means.

    A municipality's feature vector holds the share of its active establishments in each of the 100 possible
    divisions. ``distance`` is the squared distance from that vector to its cluster centroid.
    """
    profiles = (
        sector_units(spark, lake)
        .groupBy("municipio", "division")
        .count()
        .groupBy("municipio")
        .agg(
            F.expr("sum(count) AS units"),
            F.expr("map_from_entries(collect_list((int(division), count))) AS mix"),
        )
        .withColumn(
            "profile",
            F.expr(
                "transform(sequence(0, 99), code -> coalesce(mix[code], 0) / units)"
            ),
        )
        .drop("mix")
        # Initial centroids are sampled by row position, so sort to make the results reproducible.
        .sortWithinPartitions("municipio")
    )
    return k_means(materialize(profiles), "profile", segments).drop("profile")
