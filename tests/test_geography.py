"""Tests for the geography and sector rollup, using synthetic establishments."""

import random

from firmlake.plans import reports
from firmlake.sql import load_statement
from tests.support.compare import assert_same_as_sql
from tests.support.plans import count_shuffled_rows


def test_rollup_does_not_shuffle_input_rows_once_per_level(
    spark, make_lake, cluster_like, configure
):
    rng = random.Random(0)
    value_pools = {
        "cnpj_ordem": ["0001", "0002"],
        "uf": ["AA", "BB", None],
        "municipio": ["0001", None],
        "cod_cnae_fiscal_principal": ["1100000", "2200000", None],
        "situacao_cadastral": ["02", "08", None],
    }
    company_keys = [*range(4000), *rng.choices(range(40), k=400)]
    rows = [
        {"cnpj_basico": str(key)}
        | {name: rng.choice(pool) for name, pool in value_pools.items()}
        for key in company_keys
    ]
    lake = make_lake(estabelecimentos=rows)
    configure({"spark.sql.adaptive.enabled": "false"})
    assert_same_as_sql(
        reports.geography_sector_rollup(spark, lake),
        lake,
        load_statement("geography_sector_rollup"),
    )
    assert count_shuffled_rows(reports.geography_sector_rollup(spark, lake)) < 5 * len(
        rows
    )
