"""Row-level validation rules for establishments."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions import registry
from firmlake.functions.text import is_digits, matching_labels
from firmlake.operators.joins import lookup_join
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.session import run_concurrently
from firmlake.sinks.published import publish
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import ESTABLISHMENT_COLUMNS
from firmlake.workspace import resolve_output_folder


def establishment_validation(
    spark: SparkSession, lake: LakeOrPath, output: str | None = None
) -> DataFrame:
    """Validate CNPJs, dates and codes, and split the rows into a valid table and a quarantine table.

    Fails fast if an expected column is missing or is not a string. Each input row is written to exactly one
    of the two tables. Returns the CNPJ columns of the quarantined rows, with the violated rules in ``failed``.
    """
    silver_path = f"{resolve_output_folder(spark, output)}/silver"
    municipalities = read_table(spark, lake, "municipios").selectExpr(
        "cod AS municipio", "true AS is_known_place"
    )
    df = lookup_join(
        ensure_scan_parallelism(read_table(spark, lake, "estabelecimentos")),
        municipalities,
        "municipio",
    )
    violations = {
        rule: ~condition.eqNullSafe(True)
        for rule, condition in _build_validation_rules().items()
    }
    has_violation = reduce(or_, violations.values())
    valid_rows = df.where(~has_violation).select(ESTABLISHMENT_COLUMNS)
    invalid_rows = df.where(has_violation).select(
        *ESTABLISHMENT_COLUMNS, matching_labels(violations).alias("failed")
    )
    _, quarantine = run_concurrently(
        lambda: publish(valid_rows, f"{silver_path}/valid_establishments"),
        lambda: publish(invalid_rows, f"{silver_path}/valid_establishments_quarantine"),
    )
    return quarantine.select(*registry.CNPJ_PART_LENGTHS, "failed")


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition a valid row must meet. A null fails the rule for its own column."""
    has_start_date = F.isnotnull(registry.opening_date())
    has_status_date = F.isnotnull(registry.status_date())
    return {
        "cnpj": registry.has_valid_cnpj(),
        "start_date": has_start_date,
        "status_date": has_status_date,
        "date_order": F.expr("dt_inicio_atividade <= dt_situacao_cadastral")
        | ~has_start_date
        | ~has_status_date,
        "status": F.col("situacao_cadastral").isin(*registry.STATUSES),
        "cep": is_digits("cep", 8),
        "municipio": F.col("is_known_place"),
    }
