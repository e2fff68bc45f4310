"""Ownership and person-company edges derived from the partner table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.registry import (
    COMPANY_PARTNER,
    PERSON_PARTNER,
    PLACEHOLDER_DOCUMENT,
    is_partner_kind,
)
from firmlake.functions.text import is_digits
from firmlake.operators.joins import drop_singleton_keys


def get_ownership_edges(partners: DataFrame) -> DataFrame:
    """Return distinct (``owner``, ``company``) edges for corporate partners, including self-loops."""
    return (
        partners.where(
            is_partner_kind(COMPANY_PARTNER) & is_digits("cnpj_cpf_socio", 14)
        )
        .selectExpr("left(cnpj_cpf_socio, 8) AS owner", "cnpj_basico AS company")
        .distinct()
    )


def count_ownership_degrees(ownership_edges: DataFrame) -> DataFrame:
    """Count ``holdings`` and ``owners`` per ``cnpj_basico`` in the output of :func:`get_ownership_edges`."""
    return (
        ownership_edges.selectExpr(
            "stack(2, owner, true, company, false) AS (cnpj_basico, is_owner)"
        )
        .groupBy("cnpj_basico")
        .agg(
            F.expr("count_if(is_owner) AS holdings"),
            F.expr("count_if(NOT is_owner) AS owners"),
        )
    )


def get_person_partners(partners: DataFrame) -> DataFrame:
    """Filter to identifiable individual partners and add the ``person`` key column.

    Documents are masked and therefore not unique, so the key requires both name and document.
    """
    document = F.col("cnpj_cpf_socio")
    is_identifiable = (F.col("nome_socio") != "") & ~document.isin(
        "", PLACEHOLDER_DOCUMENT
    )
    return partners.where(is_partner_kind(PERSON_PARTNER) & is_identifiable).withColumn(
        "person", _person_key()
    )


def get_person_company_edges(partners: DataFrame) -> DataFrame:
    """Return distinct (``person``, ``company``) edges for individual partners."""
    return (
        get_person_partners(partners)
        .selectExpr("person", "cnpj_basico AS company")
        .distinct()
    )


def get_linking_person_edges(partners: DataFrame) -> DataFrame:
    """Like :func:`get_person_company_edges`, but prune most single-company partners, who are the vast majority."""
    edges = get_person_partners(partners).selectExpr("person", "cnpj_basico AS company")
    return drop_singleton_keys(edges, "person").distinct()


def _person_key() -> Column:
    """Build a composite key from document and name. The length prefix keeps it unambiguous for any input."""
    return F.concat_ws(":", F.length("cnpj_cpf_socio"), "cnpj_cpf_socio", "nome_socio")
