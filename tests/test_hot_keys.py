"""Data skew tests: one company is a hot key in four tables, so naively joining any two yields billions of rows."""

import pytest

from firmlake.plans import estimates, network, quality, reports, silver
from tests.support.compare import collect_sorted_rows
from tests.support.graphs import make_person_partner
from tests.support.lakes import write_lake
from tests.support.odd_lake import START

NUM_ROWS = 50_000


@pytest.fixture(scope="module")
def hot_lake(tmp_path_factory) -> str:
    company = {"cnpj_basico": "00000001"}
    branch = company | {
        "identificador": "1",
        "situacao_cadastral": "02",
        "dt_inicio_atividade": "20100101",
        "uf": "AA",
    }
    branches = [
        branch
        | {
            "cnpj_ordem": str(n),
            "municipio": f"{n % 5000:04d}",
            "cod_cnae_fiscal_principal": f"{n:07d}",
        }
        for n in range(NUM_ROWS)
    ]
    update = branch | {"cnpj_ordem": "0", "changed_at": START, "removed": False}
    tables = {
        "estabelecimentos": branches,
        "empresas": [company | {"porte_da_empresa": "1"}] * NUM_ROWS,
        "simples": [company | {"opcao_mei": "N"}] * NUM_ROWS,
        "socios": [
            make_person_partner(f"MEMBER {n}", company_id)
            for n in range(NUM_ROWS)
            for company_id in (1, n + 2)
        ],
        "estab_updates": [
            update | {"update_id": n, "municipio": f"{n % 2:04d}"}
            for n in range(NUM_ROWS + 1)
        ],
    }
    return write_lake(tmp_path_factory.mktemp("hot"), tables)


def test_fact_row_count_is_computed_without_building_fact_table(spark, hot_lake):
    reconciliation_df = quality.fact_row_reconciliation(spark, hot_lake)
    assert collect_sorted_rows(
        reconciliation_df, "source_rows", "fact_rows", "max_factor"
    ) == [(NUM_ROWS, NUM_ROWS**3, NUM_ROWS**2)]


def test_duplicate_company_rows_do_not_fan_out_branches(spark, hot_lake):
    survival_rows = collect_sorted_rows(
        reports.cohort_survival(spark, hot_lake), "nm_porte_obs", "observed"
    )
    assert survival_rows == [("Micro", NUM_ROWS)] * 3


def test_co_partners_are_counted_without_enumerating_pairs(spark, hot_lake):
    portfolios = network.partner_portfolios(spark, hot_lake).groupBy(
        "companies", "active_companies", "co_partners"
    )
    assert collect_sorted_rows(portfolios.count()) == [(2, 1, NUM_ROWS - 1, NUM_ROWS)]


def test_partner_jobs_avoid_fan_out_across_branches(spark, hot_lake):
    assert network.successor_companies(spark, hot_lake).isEmpty()
    person_counts = collect_sorted_rows(
        estimates.approx_distinct_partners(spark, hot_lake), "persons"
    )
    assert person_counts == [(pytest.approx(NUM_ROWS, rel=0.05),)] * 3


def test_relocation_flows_handles_updates_skewed_to_one_establishment(spark, hot_lake):
    flows = collect_sorted_rows(silver.relocation_flows(spark, hot_lake))
    assert flows == [
        ("0000", "0001", NUM_ROWS // 2, 1, 0),
        ("0001", "0000", NUM_ROWS // 2, 1, 0),
    ]
