"""Detect hot keys, which have too many rows for one task, and process them separately."""

from collections.abc import Sequence
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import lookup_join, skew_join
from firmlake.session import run_concurrently
from firmlake.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# Approximate row count above which a key is too large for a single task.
HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the hot-key threshold. Determines the sampling fraction.
_SAMPLED_ROWS = 200

# Duplicates compress very well, so broadcasting hot-key matches is limited by row count as well as by size.
_BROADCAST_LIMIT_ROWS = 10_000


def find_hot_keys(key: str, *tables: DataFrame) -> DataFrame | None:
    """Return the hot values of ``key`` across the tables, or None if there are none.

    Reads one column and shuffles a sample of it. The estimate only affects the query plan, never the result.
    """
    hot, hot_count = materialize_counted(
        _find_frequent_rows(union_by_name(*(table.select(key) for table in tables)))
    )
    return hot if hot_count else None


def split_hot_keys(df: DataFrame, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with normal keys and rows with ``hot`` keys."""
    [key] = hot.columns
    return lookup_join(df, hot, key, "left_anti"), lookup_join(
        df, hot, key, "left_semi"
    )


def left_join_all(
    df: DataFrame,
    key: str,
    tables: Sequence[DataFrame],
    unique: Sequence[DataFrame] = (),
) -> DataFrame:
    """Left-join large ``tables`` on ``key``, followed by the ``unique`` tables, which have at most one row per key.

    Rows with normal keys are shuffled once, and all joins reuse that partitioning. Keys that are hot
    in ``tables`` and keys that are hot only in ``df`` are each split off and joined separately.
    """
    tagged_keys = union_by_name(
        df.selectExpr(key, "false AS in_tables"),
        *(t.selectExpr(key, "true AS in_tables") for t in tables),
    )
    hot, *hot_counts = materialize_with_metrics(
        _find_frequent_rows(tagged_keys)
        .groupBy(key)
        .agg(F.bool_or("in_tables").alias("in_tables")),
        "count_if(in_tables)",
        "count_if(NOT in_tables)",
    )
    tables, hot_results = [*tables, *unique], []
    if any(hot_counts):
        tables, matches = zip(
            *(split_hot_keys(table, hot.select(key)) for table in tables)
        )
        matches = run_concurrently(
            *(partial(materialize, hot_part) for hot_part in matches)
        )
        for predicate in compress(("in_tables", "NOT in_tables"), hot_counts):
            keys = hot.where(predicate).select(key)
            hot_rows, *hot_matches = (
                split_hot_keys(side, keys)[1] for side in (df, *matches)
            )
            hot_results.append(_join_hot(hot_rows, hot_matches, keys))
        df = split_hot_keys(df, hot.select(key))[0]
    for table in tables:
        df = df.join(table.hint("merge"), key, "left")
    return union_by_name(df, *hot_results)


def _find_frequent_rows(df: DataFrame) -> DataFrame:
    """Estimate from a sample which rows occur more than ``HOT_KEY_ROWS`` times."""
    fraction = min(1.0, _SAMPLED_ROWS / HOT_KEY_ROWS)
    sample_counts = df.sample(fraction=fraction, seed=0).groupBy(df.columns).count()
    return sample_counts.where(F.col("count") > fraction * HOT_KEY_ROWS).drop("count")


def _join_hot(df: DataFrame, tables: Sequence[DataFrame], hot: DataFrame) -> DataFrame:
    """Join hot-key rows by broadcast if there are few matches, otherwise by a skew join that can split either side."""
    [key] = hot.columns
    for matches, match_count in run_concurrently(
        *(partial(_pad_unmatched_keys, table, hot) for table in tables)
    ):
        if match_count <= _BROADCAST_LIMIT_ROWS:
            df = lookup_join(df, matches, key)
        else:
            df = skew_join(df, matches.hint("merge"), key)
    return df


def _pad_unmatched_keys(matches: DataFrame, hot: DataFrame) -> tuple[DataFrame, int]:
    """Add a row of nulls for each unmatched hot key, since only an inner join can split skew on its right side."""
    unmatched = hot.join(
        matches.select(hot.columns).distinct(), hot.columns, "left_anti"
    )
    return materialize_counted(union_by_name(matches, unmatched))
