"""Read lookup tables in a form that can be joined without fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.sources.lake import LakeOrPath, read_table


def read_code_labels(
    spark: SparkSession,
    lake: LakeOrPath,
    code_list: str,
    code_column: str,
    label_column: str,
) -> DataFrame:
    """Read one code list from ``codigos``, renaming its columns to ``code_column`` and ``label_column``."""
    codes = read_table(spark, lake, "codigos").where(F.col("lista") == code_list)
    return codes.select("cod", "descricao").toDF(code_column, label_column)


def deduplicate_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Deduplicate ``mun_ibge`` to one row per municipality, keeping the lowest IBGE code."""
    return crosswalk.groupBy("cd_reg").agg(F.min("cd7_ibge").alias("cd7_ibge"))


def read_municipality_names(
    spark: SparkSession, lake: LakeOrPath, label_column: str
) -> DataFrame:
    """Return each ``municipio`` code with its name in ``label_column``."""
    return read_table(spark, lake, "municipios").toDF("municipio", label_column)
