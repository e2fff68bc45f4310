"""Supervised classifiers. Each output includes the ``held_out`` rows so that accuracy can be evaluated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.company_size import OFFICIAL_SIZE_NAMES
from firmlake.functions.dates import EXTRACT_DATE
from firmlake.functions.registry import (
    capital_amount,
    closing_date,
    division,
    is_head_office,
    opening_date,
)
from firmlake.functions.text import normalize_name
from firmlake.operators.learning import class_probabilities, classify_texts, log_bin
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import COMPANY_KEY
from firmlake.workspace import materialize

EARLY_CLOSURE_MONTHS = 36

# Fallback when no company has a declared size: micro, by far the most common class.
DEFAULT_SIZE = "1"


def closure_risk_model(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Estimate each company's ``risk`` of closing within three years of opening.

    The features are legal form, size, capital, sector, state and opening year; registration status is excluded.
    ``closed_early`` is the observed outcome; it is null for companies under three years old at the extract date.
    """
    opening_attributes = F.struct(F.col("opened"), division().alias("division"), "uf")
    lifecycles = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_head_office())
        .withColumn("opened", opening_date())
        .groupBy(COMPANY_KEY)
        .agg(
            F.min(F.when(F.isnotnull("opened"), opening_attributes)).alias("start"),
            F.min(closing_date()).alias("closed"),
        )
        .where("start IS NOT NULL")
        .select(*COMPANY_KEY, "start.*", "closed")
    )
    cutoff_date = F.add_months("opened", EARLY_CLOSURE_MONTHS)
    closed_early = F.when(
        cutoff_date <= EXTRACT_DATE, (F.col("closed") <= cutoff_date).eqNullSafe(True)
    )
    companies = lifecycles.join(
        _read_deduplicated_companies(spark, lake), COMPANY_KEY, "left"
    ).withColumns(
        {
            "held_out": _is_holdout(),
            "closed_early": closed_early,
            "label": F.when(~_is_holdout(), closed_early),
            "era": F.floor(F.year("opened") / 5).cast("string"),
            "capital_band": log_bin("capital", per_decade=2).cast("string"),
        }
    )
    features = ["legal_form", "declared", "capital_band", "division", "uf", "era"]
    return class_probabilities(materialize(companies), features, "label").selectExpr(
        *COMPANY_KEY,
        "held_out",
        "closed_early",
        "coalesce(try_element_at(probabilities, true), 0D) AS risk"
    )


def company_size_imputation(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Predict every company's official size from its legal form, capital and number of establishments.

    ``filled`` is the declared size if it is valid, and the predicted size otherwise.
    """
    establishment_counts = (
        read_table(spark, lake, "estabelecimentos")
        .groupBy(COMPANY_KEY)
        .agg(F.count_distinct("cnpj_ordem").alias("establishments"))
    )
    companies = (
        _read_deduplicated_companies(spark, lake)
        .join(establishment_counts, COMPANY_KEY, "left")
        .withColumns(
            {
                "held_out": _is_holdout(),
                "label": F.when(~_is_holdout(), F.col("declared")),
                "capital_decade": log_bin("capital", per_decade=1).cast("string"),
                "capital_band": log_bin("capital", per_decade=5).cast("string"),
                "premises_band": log_bin("establishments", per_decade=5).cast("string"),
            }
        )
    )
    features = ["legal_form", "capital_decade", "capital_band", "premises_band"]
    predicted_size = F.expr(
        "array_max(transform(map_entries(probabilities), size -> struct(size.value, size.key))).key"
    )
    return (
        class_probabilities(materialize(companies), features, "label")
        .select(
            *COMPANY_KEY,
            "declared",
            "held_out",
            F.coalesce(predicted_size, F.lit(DEFAULT_SIZE)).alias("predicted")
        )
        .withColumn("filled", F.coalesce("declared", "predicted"))
    )


def activity_from_name(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Predict a business's sector from its trade name, to impute missing codes and check suspect ones."""
    businesses = materialize(
        read_table(spark, lake, "estabelecimentos")
        .where("trim(nome_fantasia) <> ''")
        .select(*COMPANY_KEY, "nome_fantasia", division().alias("division"))
        .distinct()
        .withColumns(
            {
                "held_out": _is_holdout(),
                "label": F.when(~_is_holdout(), F.col("division")),
                "words": normalize_name("nome_fantasia"),
            }
        )
    )
    predictions = classify_texts(businesses, "words", "label")
    return predictions.select(
        *COMPANY_KEY, "nome_fantasia", "division", "held_out", "predicted"
    )


def _is_holdout() -> Column:
    """Return whether a company is in the deterministic 20% holdout set, which is scored but excluded from training."""
    return F.substring("cnpj_basico", -1, 1).isin("0", "1")


def _read_deduplicated_companies(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Read one row per company, taking the maximum valid value of each column across duplicate records."""
    size = F.col("porte_da_empresa")
    return (
        read_table(spark, lake, "empresas")
        .groupBy(COMPANY_KEY)
        .agg(
            F.max(F.trim("natureza_juridica")).alias("legal_form"),
            F.max(F.when(size.isin(*OFFICIAL_SIZE_NAMES), size)).alias("declared"),
            F.max(capital_amount()).alias("capital"),
        )
    )
