"""Column statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.grouping import union_by_name
from firmlake.plans.fact.build import registry_fact
from firmlake.sources.lake import LakeOrPath


def fact_column_profile(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Profile every column of the fact table for completeness and cardinality."""
    return profile_text_columns(registry_fact(spark, lake))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, blank and exact distinct counts, and its minimum and maximum length.

    The input is scanned once. Pre-aggregating by value avoids skew: a frequent value is shuffled only
    once per task, and no single task receives all of a column's values.
    """
    value_counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholder rows ensure every column is reported even if the input is empty.
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return (
        union_by_name(value_counts, column_names.withColumn("count", F.lit(0)))
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(IF(trim(value) = '', count, 0)) AS blank_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
