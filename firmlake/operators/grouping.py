"""Grouping and aggregation helpers shared across jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_cols`` (nulls lowest). Supports streaming.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest.selectExpr(
        *(column if column in keys else f"_latest.{column}" for column in df.columns)
    )


def greatest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`latest_per_key`, but ordered by all non-key columns from left to right."""
    value_cols = [column for column in df.columns if column not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*value_cols)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_sorted_set(column: Column | str) -> Column:
    """Collect a group's distinct non-null values in ascending order. Strings sort by code point."""
    return F.sort_array(F.collect_set(column))


def any_row(condition: Column) -> Column:
    """Return whether the condition is true for any row in the group; never null."""
    return F.coalesce(F.bool_or(condition), F.lit(False))


def share_of_group(amount_col: str, *keys: str) -> Column:
    """Return each row's fraction of its group total. Intended for aggregated data with few rows per group."""
    return F.col(amount_col) / F.sum(amount_col).over(Window.partitionBy(*keys))
