"""Join helpers for skewed keys and small lookup tables."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.partitions import estimated_bytes, count_stored_rows
from firmlake.workspace import materialize

# Maximum table size to broadcast, as estimated by the optimizer from file sizes.
BROADCAST_LIMIT_BYTES = 16 << 20

# Duplicates compress very well, so the row count is limited too.
BROADCAST_LIMIT_ROWS = 1_000_000

# Spark map lookups are linear scans, so labels are bucketed into this many small maps and their total size is capped.
_LABEL_MAPS = 32
LABEL_MAP_LIMIT_BYTES = 256 << 10


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from their own shuffles and nothing
    downstream relies on the join's partitioning. A side that was just grouped by the key, or a second
    join or aggregation on it, silently disables the optimization. Joining on an extra hash of the key,
    which no other operator partitions by, keeps it enabled. The result matches a plain join, and a
    small side is still broadcast. In a left, semi or anti join, put the skewed side on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    seed = zlib.crc32(" ".join([how, *left.columns, *right.columns]).encode())
    hash_expr = f"hash({seed}L, {', '.join(keys)}) AS _route"
    return (
        left.selectExpr("*", hash_expr)
        .join(right.selectExpr("*", hash_expr), ["_route", *keys], how)
        .drop("_route")
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`skew_join` without broadcasting. In a loop, a broadcast would collect a table on every iteration."""
    return skew_join(left, right.hint("merge"), on, how)


def is_broadcastable(table: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether a table is within the broadcast size and row limits."""
    return (
        estimated_bytes(table) <= limit
        and count_stored_rows(table) <= BROADCAST_LIMIT_ROWS
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "left",
    limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small enough and otherwise using :func:`skew_join`."""
    if is_broadcastable(lookup, limit):
        return df.join(F.broadcast(lookup), on, how)
    return skew_join(df, lookup, on, how)


def drop_singleton_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows whose key occurs only once, as a prefilter for work that only needs shared keys.

    Keys are counted by hash to keep the shuffle small, so a rare collision may retain a singleton key.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().where("count > 1").drop("count")
    )
    return skew_join(hashed, duplicate_hashes, "_hash", "left_semi").drop("_hash")


def decode_arrays(
    df: DataFrame, column: str, labels: DataFrame, limit: int = LABEL_MAP_LIMIT_BYTES
) -> DataFrame:
    """Replace the codes in an array column with their labels, preserving order and dropping unmatched codes.

    ``labels`` has two columns: a unique code and its label. If its estimated size is within ``limit``, it
    is sent to every task as a map. Otherwise each distinct array is decoded once, using a join.
    """
    labels = labels.toDF("code", "label").dropna()
    if estimated_bytes(labels) <= limit:
        bucket_expr = f"pmod(hash(code), {_LABEL_MAPS})"
        label_maps = (
            labels.groupBy(F.expr(f"{bucket_expr} AS shelf"))
            .agg(
                F.expr("map_from_entries(collect_list(struct(code, label))) AS labels")
            )
            .selectExpr("map_from_entries(collect_list(struct(shelf, labels)))")
        )
        decoded = df.withColumn("_by_code", label_maps.scalar()).withColumn(
            "_labels",
            F.expr(
                f"array_compact(transform({column}, code -> _by_code[{bucket_expr}][code]))"
            ),
        )
    else:
        codes = (
            df.select(column)
            .distinct()
            .selectExpr(column, f"posexplode({column}) AS (position, code)")
        )
        ordered_labels = F.sort_array(F.collect_list(F.struct("position", "label")))[
            "label"
        ]
        label_arrays = (
            skew_join(codes, labels, "code")
            .groupBy(column)
            .agg(ordered_labels.alias("_labels"))
        )
        decoded = skew_join(df, label_arrays, column, "left")
    return decoded.withColumn(column, F.coalesce("_labels", F.array())).select(
        df.columns
    )
