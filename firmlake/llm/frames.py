"""Materialization, document keys and other DataFrame helpers shared by the operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.operators.joins import skew_join
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.session import setting
from firmlake.workspace import SUCCESS_MARKER_OPTION, new_scratch_path, scratch_scope

# Controls whether shuffle files are deleted when a query ends rather than at a later garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from ``folder`` with enough partitions for expensive per-row processing."""
    return ensure_scan_parallelism(spark.read.parquet(f"{folder}/{name}.parquet"))


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, delete its shuffle files, and read it back.

    This limits recomputation after executor loss to part of one step, and keeps only one step's shuffle files on the
    executors' disks at a time.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.option(SUCCESS_MARKER_OPTION, False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_with_metrics(df: DataFrame, *metrics: str) -> tuple:
    """Return the result of :func:`store`, followed by the values of the SQL aggregates observed during the write."""
    observation = Observation()
    metric_cols = [
        F.expr(metric).alias(f"measure_{i}") for i, metric in enumerate(metrics)
    ]
    stored_df = store(df.observe(observation, *metric_cols))
    return stored_df, *(observation.get[f"measure_{i}"] for i in range(len(metrics)))


def run_with_scratch_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return store(build_df(), path)


def document_key() -> Column:
    """Build a key that identifies a document even with duplicate or null IDs. Keys sort by ``doc_id``, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    ).alias("key")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, which replace any fields of the same name."""
    fields = df.schema["row"].dataType.names
    row_cols = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name) for name in fields
    ]
    return df.select(
        *row_cols, *(column.alias(name) for name, column in columns.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, which Spark doesn't guarantee inside array lambdas."""
    return F.transform(F.array(value), body)[0]


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each group. ``group_col`` must be non-null.

    Range partitioning splits large groups into slices. Window functions run within each slice and over slice totals.
    """
    # Range boundaries come from a random sample, so materialize the partition IDs before anything depends on them.
    sliced_df = store(
        df.repartitionByRange(F.col(group_col), *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    totals = sliced_df.groupBy(group_col, "_slice").agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("_total")
    joined_df = skew_join(
        sliced_df,
        totals.select(group_col, "_slice", offset.alias("_carried")),
        [group_col, "_slice"],
    )
    window = (
        Window.partitionBy(group_col, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined_df.select(
        *df.columns,
        (F.col("_carried") + F.sum(amount).over(window) - amount).alias(output_col),
    )
