"""Build the fact table: establishments enriched with company, partner, tax option and location data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.company_size import size_columns
from firmlake.functions.registry import full_cnpj
from firmlake.operators.buckets import (
    BUCKET_COLUMN,
    build_bucket_filter,
    store_by_bucket,
)
from firmlake.operators.hot_keys import left_join_all
from firmlake.operators.joins import lookup_join
from firmlake.plans.fact.partners import format_partner_lists, aggregate_partner_sets
from firmlake.plans.fact.size_classes import TAX_OPTION_COLUMNS
from firmlake.session import run_concurrently
from firmlake.sinks.catalog import recreate_managed_table
from firmlake.sinks.published import PublishedTable
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.workspace import materialize, resolve_output_folder

# Maps each fact column, in output order, to its source column. Consumers depend on these
# names, including the misspelled ones.
FACT_COLUMNS = {
    "nu_cnpj": "nu_cnpj",
    "nu_cnpj_raiz": "cnpj_basico",
    "porte_da_empresa": "porte_da_empresa",
    "nm_porte_obs": "nm_porte_obs",
    "nm_porte_receita": "nm_porte_receita",
    "nm_identificador_filia_matriz": "identificador",
    "nome_fantasia": "nome_fantasia",
    "razao_social": "razao_social_nome_empresarial",
    "situacao_cadastral": "situacao_cadastral",
    "cd_motivo_situacao_cadastral": "cod_motivo_situacao_cadastral",
    "dt_inicio_atividadfe": "dt_inicio_atividade",
    "cd_cnae_fiscal_principal": "cod_cnae_fiscal_principal",
    "cd_cnae_fiscal_secundaria": "cod_cnae_fiscal_secundaria",
    "tipo_logradouro": "tipo_de_logradouro",
    "logradouro": "logradouro",
    "numero": "numero",
    "complemento": "complemento",
    "bairro": "bairro",
    "cep": "cep",
    "uf": "uf",
    "cd_mun_reg": "municipio",
    "nm_mun": "descricao",
    "cd_mun_ibg": "cd7_ibge",
    "ddd_1": "ddd_1",
    "telefone_1": "telefone_1",
    "ddd_2": "ddd_2",
    "telefone_2": "telefone_2",
    "correio_eletronico": "correio_eletronico",
    "dt_situacao_cadastral": "dt_situacao_cadastral",
    "opcao_simples": "opcao_simples",
    "opcao_mei": "opcao_mei",
    "nome_socios": "nome_socios",
    "cnpj_cpf_socios": "cnpj_cpf_socios",
    "cd_identificador_socios": "cod_identificador_socios",
}

MANAGED_TABLE = "firmlake.registry_fact"


@dataclass(frozen=True)
class FactLookups:
    """The five lookup tables joined to establishments to build the fact table."""

    empresas: DataFrame
    socios: DataFrame
    simples: DataFrame
    mun_ibge: DataFrame
    municipios: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, lake: LakeOrPath) -> "FactLookups":
        """Read all lookup tables from the lake."""
        return cls(
            *run_concurrently(
                *(partial(read_table, spark, lake, field.name) for field in fields(cls))
            )
        )

    def prepared(self) -> "FactLookups":
        """Store the company tables by bucket so that each small batch reads only the buckets it needs."""
        return self._with_company_tables(lambda df: store_by_bucket(df, "cnpj_basico"))

    def narrowed_to(self, establishments_df: DataFrame) -> "FactLookups":
        """Filter the company tables to the given establishments' companies, so small updates shuffle little data."""
        company_keys_df = establishments_df.select("cnpj_basico").distinct()
        bucket_filter = (
            build_bucket_filter(company_keys_df, "cnpj_basico")
            if BUCKET_COLUMN in self.empresas.columns
            else "true"
        )

        def filter_to_companies(df: DataFrame) -> DataFrame:
            return materialize(
                lookup_join(
                    df.where(bucket_filter).drop(BUCKET_COLUMN),
                    company_keys_df,
                    "cnpj_basico",
                    "left_semi",
                )
            )

        return self._with_company_tables(filter_to_companies)

    def enrich(
        self, establishments_df: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Join the lookups and return the pass-through columns in ``carry``, followed by the fact columns.

        Every establishment is preserved: unmatched keys give nulls, and duplicate lookup keys duplicate the row.
        The wide establishment rows are shuffled at most once, and hot keys (large chains) are not shuffled at all.
        """
        company_dfs = [
            self.empresas.drop("capital_social"),
            self.simples.select(TAX_OPTION_COLUMNS),
        ]
        enriched_df = left_join_all(
            establishments_df,
            "cnpj_basico",
            company_dfs,
            unique=[format_partner_lists(aggregate_partner_sets(self.socios))],
        )
        enriched_df = lookup_join(
            enriched_df,
            self.mun_ibge.withColumnRenamed("cd_reg", "municipio"),
            "municipio",
        )
        enriched_df = lookup_join(
            enriched_df,
            self.municipios.withColumnRenamed("cod", "municipio"),
            "municipio",
        )
        return enriched_df.withColumns(
            {"nu_cnpj": full_cnpj(), **size_columns()}
        ).selectExpr(
            *carry, *(f"{source} AS {name}" for name, source in FACT_COLUMNS.items())
        )

    def _with_company_tables(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "FactLookups":
        table_names = ("empresas", "socios", "simples")
        return replace(
            self,
            **dict(
                zip(
                    table_names,
                    run_concurrently(
                        *(partial(transform, vars(self)[name]) for name in table_names)
                    ),
                )
            ),
        )


def registry_fact(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Compute the 34-column establishment fact table without writing it."""
    return FactLookups.read(spark, lake).enrich(
        read_table(spark, lake, "estabelecimentos")
    )


def registry_fact_build(
    spark: SparkSession,
    lake: LakeOrPath,
    output: str | None = None,
    managed_table: str = MANAGED_TABLE,
    format: str = "parquet",
) -> DataFrame:
    """Build the establishment fact table and publish it to the gold folder and a managed table.

    Writes plain files in the given format to ``<output>/gold/registry_fact``, replacing the previous files only
    after the write completes. The six input tables stay registered as temp views under their own names, so the
    result can be validated in SQL. Returns the rows read back from the gold table.
    """
    establishments_df = read_table(spark, lake, "estabelecimentos")
    lookups = FactLookups.read(spark, lake)
    for name, df in {"estabelecimentos": establishments_df, **vars(lookups)}.items():
        df.createOrReplaceTempView(name)
    return publish_fact(
        lookups.enrich(establishments_df),
        resolve_output_folder(spark, output),
        managed_table,
        format,
    )


def gold_table(
    spark: SparkSession, output: str, format: str = "parquet"
) -> PublishedTable:
    """Return a handle to the gold fact table under ``output``."""
    return PublishedTable(spark, f"{output}/gold/registry_fact", format)


def publish_fact(
    df: DataFrame, output: str, managed_table: str, format: str
) -> DataFrame:
    """Overwrite the gold table and return its rows. The managed table is loaded from it to avoid recomputation."""
    fact_df = gold_table(df.sparkSession, output, format).replace(df)
    recreate_managed_table(fact_df, managed_table, f"{output}/warehouse")
    return fact_df
