"""Stratified sampling with exact quotas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.joins import skew_join
from firmlake.operators.series import running_total

# Number of leading hash bits that determine a row's bucket.
_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's ``n`` distinct rows and add ``stratum_size`` and ``weight``.

    Rows with the lowest seeded hash of their values are selected, so the sample doesn't depend on
    row order or partitioning. To avoid sorting a whole stratum, row counts per hash bucket determine
    how many rows each bucket contributes, and only the contributing buckets are ranked.
    """
    hashed_df = df.withColumns(
        {"_stratum": F.struct(*strata), "_number": F.xxhash64(F.lit(seed), *df.columns)}
    ).withColumn("_bucket", F.shiftright("_number", 64 - _BUCKET_BITS))
    quotas_df = (
        hashed_df.groupBy("_stratum", "_bucket")
        .count()
        .withColumns(
            {
                "stratum_size": F.sum("count").over(Window.partitionBy("_stratum")),
                "_before": running_total("count", ["_stratum"], "_bucket")
                - F.col("count"),
            }
        )
        .withColumn("_quota", F.expr(f"(stratum_size + {one_in - 1}) DIV {one_in}"))
        .where("_before < _quota")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_number", *df.columns)
    )
    return (
        skew_join(hashed_df, quotas_df, ["_stratum", "_bucket"])
        .withColumn("_rank", rank_in_bucket)
        .where("_before + _rank <= _quota")
        .selectExpr(*df.columns, "stratum_size", "stratum_size / _quota AS weight")
    )
