"""Data skipping that lets a small batch read only the parts of a large table that contain its keys.

Rows are sorted by a hash bucket of their key. Filtering on the batch's buckets then lets Parquet skip the files,
row groups and pages of all other buckets, without needing a directory or file per bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.partitions import estimated_bytes
from firmlake.workspace import materialize

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 1 << 14

# Below this size, scanning a table is as fast as reading its footer, so sorting gains nothing.
SORTED_FROM_BYTES = 32 << 20


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the hash bucket of ``key`` as ``BUCKET_COLUMN``."""
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.hash(key), F.lit(NUM_BUCKETS)))


def store_by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Bucket a static table for repeated small lookups, sorting and materializing it if it is large enough."""
    bucketed = with_bucket(df, key)
    if estimated_bytes(df) < SORTED_FROM_BYTES:
        return bucketed
    # The second sort key lets a hot key span several files.
    return materialize(bucketed.orderBy(BUCKET_COLUMN, F.hash(*df.columns)))


def build_bucket_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate matching a superset of the rows with the batch's keys. Collects at most ``NUM_BUCKETS`` ids."""
    bucket_ids = with_bucket(batch, key).agg(F.collect_set(BUCKET_COLUMN)).first()[0]
    if len(bucket_ids) > NUM_BUCKETS // 4:
        return F.lit(True)
    return (
        F.expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})")
        if bucket_ids
        else F.lit(False)
    )
