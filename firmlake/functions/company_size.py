"""Observed and official company size classifications."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observed size classes and the attribute values each requires. The first matching rule applies.
SIZE_RULES = [
    ("GOV", {"legal_sector": ["1"]}),
    ("SFL", {"legal_sector": ["3"]}),
    ("MEI", {"legal_form": ["2135"], "micro_entrepreneur": ["S"]}),
    ("Micro", {"declared_size": ["1", "2"]}),
    ("Pequena", {"declared_size": ["3", "4"]}),
    ("Pequena", {"declared_size": ["5"], "simplified_tax": ["S"]}),
    ("Média e grande", {"declared_size": ["5"], "simplified_tax": ["N"]}),
]
UNCLASSIFIED = "Nao informado"

# Official name for each declared size code, and the fallback for any other value.
OFFICIAL_SIZE_NAMES = {
    "1": "Micro Empresa",
    "3": "Empresa de Pequeno Porte",
    "5": "Demais",
}
OFFICIAL_SIZE_UNKNOWN = "Nao Informado"


def observed_size_class() -> Column:
    """Derive the size class from legal form, declared size and tax options. Never returns null."""
    attributes = {
        "legal_sector": F.substring("natureza_juridica", 1, 1),
        "legal_form": F.col("natureza_juridica"),
        "declared_size": F.col("porte_da_empresa"),
        "micro_entrepreneur": F.col("opcao_mei"),
        # A null option means the company is not enrolled in the simplified tax regime.
        "simplified_tax": F.coalesce("opcao_simples", F.lit("N")),
    }
    cases = (
        F.when(
            reduce(
                and_,
                (attributes[name].isin(values) for name, values in criteria.items()),
            ),
            size_class,
        )
        for size_class, criteria in SIZE_RULES
    )
    return F.coalesce(*cases, F.lit(UNCLASSIFIED))


def official_size_name() -> Column:
    """Map the declared size code to its official name. Never returns null."""
    declared_size = F.col("porte_da_empresa")
    cases = (
        F.when(declared_size == code, name)
        for code, name in OFFICIAL_SIZE_NAMES.items()
    )
    return F.coalesce(*cases, F.lit(OFFICIAL_SIZE_UNKNOWN))


def size_columns() -> dict[str, Column]:
    """Return both classifications keyed by column name, for use with ``withColumns``."""
    return {
        "nm_porte_obs": observed_size_class(),
        "nm_porte_receita": official_size_name(),
    }
