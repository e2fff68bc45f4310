"""Export results for downstream consumers that don't use this library."""

from pyspark.sql import DataFrame

# Table formats whose native overwrite is atomic and retains the previous data files.
TRANSACTIONAL_FORMATS = ("delta", "iceberg")


def save_as(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Write ``df`` in any format the session supports.

    Transactional tables are overwritten. Other formats fail if ``path`` already exists, because an
    overwrite would delete the existing data first.
    """
    df.write.save(
        path,
        format=format,
        mode="overwrite" if format in TRANSACTIONAL_FORMATS else "errorifexists",
    )
