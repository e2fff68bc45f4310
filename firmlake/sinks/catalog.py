"""Write results to managed catalog tables so they can be queried by name."""

import uuid

from pyspark.sql import DataFrame


def recreate_managed_table(df: DataFrame, table: str, warehouse_dir: str) -> DataFrame:
    """Drop the managed table ``database.name`` if it exists and recreate it from ``df``.

    The table uses the session's default format, ``spark.sql.sources.default``. Two things make it
    safe to rerun after an interruption. First, the table is registered before data is inserted, so
    the next drop also removes any partially written files. Second, a database missing from the
    catalog gets a unique folder under ``warehouse_dir``, which avoids conflicts with files left by
    an earlier session with an ephemeral catalog.
    """
    spark = df.sparkSession
    database, _, _ = table.rpartition(".")
    if database:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
            args={
                "database": database,
                "location": f"{warehouse_dir}/{uuid.uuid4().hex}",
            },
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", args={"table": table})
    spark.catalog.createTable(table, schema=df.schema)
    df.write.insertInto(table)
    return spark.table(table)
