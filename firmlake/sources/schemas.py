"""Input table schemas. Registry codes are strings because leading zeros, case and whitespace are significant."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMPANY_KEY = ["cnpj_basico"]
ESTABLISHMENT_KEY = ["cnpj_basico", "cnpj_ordem"]

ESTABLISHMENT_COLUMNS = [
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador",
    "nome_fantasia",
    "situacao_cadastral",
    "dt_situacao_cadastral",
    "cod_motivo_situacao_cadastral",
    "dt_inicio_atividade",
    "cod_cnae_fiscal_principal",
    "cod_cnae_fiscal_secundaria",
    "tipo_de_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "correio_eletronico",
]

# Maps alternate spellings found in silver tables to canonical column names.
COLUMN_ALIASES = {"cod_cnae_fiscal_secundária": "cod_cnae_fiscal_secundaria"}

# Zero-padding widths for codes that manually maintained tables may store as integers.
NUMERIC_CODE_WIDTHS = {
    ("municipios", "cod"): 4,
    ("mun_ibge", "cd_reg"): 4,
    ("mun_ibge", "cd7_ibge"): 7,
}


def schema_of(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from column names or ``(name, type)`` pairs. The type defaults to string."""
    typed_columns = (
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


_ARCHIVE_SCHEMA = schema_of(
    ("archive_id", LongType()),
    "folder",
    "file_name",
    ("landed_at", TimestampNTZType()),
    ("content", BinaryType()),
)

SCHEMAS = {
    "estabelecimentos": schema_of(*ESTABLISHMENT_COLUMNS),
    "empresas": schema_of(
        "cnpj_basico",
        "razao_social_nome_empresarial",
        "natureza_juridica",
        "capital_social",
        "porte_da_empresa",
    ),
    "socios": schema_of(
        "cnpj_basico",
        "cod_identificador_socio",
        "nome_socio",
        "cnpj_cpf_socio",
        "cod_qualificacao_socio",
        "dt_entrada_sociedade",
        "cod_pais",
    ),
    "simples": schema_of(
        "cnpj_basico",
        "opcao_simples",
        "dt_opcao_simples",
        "dt_exclusao_simples",
        "opcao_mei",
        "dt_opcao_mei",
        "dt_exclusao_mei",
    ),
    "estab_updates": schema_of(
        ("update_id", LongType()),
        ("changed_at", TimestampNTZType()),
        ("received_at", TimestampNTZType()),
        ("removed", BooleanType()),
        *ESTABLISHMENT_COLUMNS,
    ),
    "municipios": schema_of("cod", "descricao"),
    "mun_ibge": schema_of("cd_reg", "cd7_ibge"),
    "codigos": schema_of("cod", "lista", "descricao"),
    "dim_map": schema_of("token", "dim"),
    "landing_runs": schema_of(
        ("run_id", LongType()),
        ("started_at", TimestampNTZType()),
        "tabela",
        "arquivo",
        "exec_manual",
        "html",
    ),
    "landing_files": schema_of(
        ("run_id", LongType()),
        "dir_path",
        "file_name",
        ("size_bytes", LongType()),
        ("modified_at", TimestampNTZType()),
    ),
    "landed_archives": _ARCHIVE_SCHEMA,
    "landed_code_archives": _ARCHIVE_SCHEMA,
}
