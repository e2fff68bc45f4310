"""Company-level size classification, independent of establishments."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.company_size import UNCLASSIFIED, size_columns
from firmlake.operators.hot_keys import left_join_all
from firmlake.operators.joins import skew_join
from firmlake.sources.lake import LakeOrPath, read_table

_COMPANY_COLUMNS = ["cnpj_basico", "natureza_juridica", "porte_da_empresa"]
TAX_OPTION_COLUMNS = ["cnpj_basico", "opcao_simples", "opcao_mei"]


def company_size_class(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Return every company with its observed size class and official size label.

    As in the fact table, a company with duplicates in either input gets one row per combination.
    """
    companies_df, tax_options_df = _read_classification_inputs(spark, lake)
    return left_join_all(companies_df, "cnpj_basico", [tax_options_df]).withColumns(
        size_columns()
    )


def distinct_classes(spark: SparkSession, lake: LakeOrPath, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` that ``company_size_class`` produces for each company.

    Both inputs are deduplicated before the join, leaving at most a few rows per company on each side.
    """
    companies_df, tax_options_df = (
        df.distinct() for df in _read_classification_inputs(spark, lake)
    )
    classified_df = companies_df.join(
        tax_options_df, "cnpj_basico", "left"
    ).withColumns(size_columns())
    return classified_df.select("cnpj_basico", *columns).distinct()


def with_observed_class(
    spark: SparkSession, lake: LakeOrPath, df: DataFrame
) -> DataFrame:
    """Add ``nm_porte_obs``, repeating each row per size class of its company. Unmatched rows get ``UNCLASSIFIED``."""
    classes_df = distinct_classes(spark, lake, "nm_porte_obs")
    return skew_join(df, classes_df, "cnpj_basico", "left").fillna(
        {"nm_porte_obs": UNCLASSIFIED}
    )


def _read_classification_inputs(
    spark: SparkSession, lake: LakeOrPath
) -> tuple[DataFrame, DataFrame]:
    companies_df = read_table(spark, lake, "empresas").select(_COMPANY_COLUMNS)
    return companies_df, read_table(spark, lake, "simples").select(TAX_OPTION_COLUMNS)
