"""Time series operators over calendar periods numbered by consecutive integers.

The input has one row per key and period, so the number of periods bounds the size of every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, last: Column | None = None
) -> DataFrame:
    """Add zero-filled rows for each key's missing periods, starting from its first period.

    Each series ends at ``last`` if given, otherwise at the key's own last period.
    """
    measures = [column for column in df.columns if column not in (*keys, period_col)]
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    ranges_df = (
        df.withColumn("_last", F.col(period_col) if last is None else last)
        .where(f"{period_col} <= _last")
        .withColumn("_until", F.coalesce(next_period - 1, "_last"))
    )
    return ranges_df.withColumn(
        "_filled", F.explode(F.sequence(period_col, "_until"))
    ).selectExpr(
        *keys,
        f"_filled AS {period_col}",
        *(
            f"IF(_filled = {period_col}, {measure}, 0) AS {measure}"
            for measure in measures
        ),
    )


def running_total(amount: Column | str, keys: Sequence[str], period_col: str) -> Column:
    """Return the cumulative sum of ``amount`` per key, up to and including the current period."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window)
