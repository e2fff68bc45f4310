"""Tests on small synthetic registry datasets with hand-calculated expected results."""

from datetime import datetime

from firmlake.plans import network, reports, silver
from firmlake.plans.reports.activities import generate_activity_pairs
from tests.support.compare import collect_sorted_rows
from tests.support.graphs import make_person_partner


def make_establishment(company: str, status: str | None = None, **columns) -> dict:
    return {
        "cnpj_basico": company,
        "cnpj_ordem": "0001",
        "situacao_cadastral": status,
        **columns,
    }


def update(
    update_id: int, changed_at: datetime, company: str, status: str | None, **columns
) -> dict:
    """Build an establishment change record. A status of None marks a delete."""
    return make_establishment(
        company,
        status,
        update_id=update_id,
        changed_at=changed_at,
        removed=status is None,
        **columns,
    )


def test_history_skips_noop_updates_and_has_gap_while_deleted(spark, make_lake):
    days = [datetime(2024, 1, day) for day in range(1, 6)]
    changes = [
        (1, 0, "02"),
        (2, 1, "08"),
        (3, 1, "03"),
        (4, 2, None),
        (5, 3, "03"),
        (6, 4, "03"),
    ]
    lake = make_lake(
        estabelecimentos=[
            make_establishment("A", "01"),
            make_establishment("A", "02"),
            make_establishment("B", "02"),
        ],
        estab_updates=[
            update(update_id, days[day_index], "A", status)
            for update_id, day_index, status in changes * 2
        ],
    )
    columns = "cnpj_basico", "version", "situacao_cadastral", "valid_from", "valid_to"
    assert collect_sorted_rows(silver.establishment_history(spark, lake), *columns) == [
        ("A", 1, "02", None, days[1]),
        ("A", 2, "03", days[1], days[2]),
        ("A", 3, "03", days[3], None),
        ("B", 1, "02", None, None),
    ]


def test_active_stock_handles_relocations_closures_and_months_without_updates(
    spark, make_lake
):
    lake = make_lake(
        estabelecimentos=[
            *(make_establishment(company, "02", uf="SP") for company in "ABB"),
            make_establishment("C", "08"),
        ],
        estab_updates=[
            update(1, datetime(2024, 1, 10), "A", "08", uf="SP"),
            update(2, datetime(2024, 1, 31, 23, 59), "A", "02", uf="RJ"),
            update(3, datetime(2024, 3, 1), "B", None),
            update(4, datetime(2024, 3, 9), "C", "02"),
        ],
    )
    active_counts = [
        (month.month, uf, active)
        for month, uf, active in collect_sorted_rows(
            silver.month_end_active_stock(spark, lake)
        )
    ]
    assert active_counts == [
        (1, "RJ", 1),
        (1, "SP", 1),
        (2, "RJ", 1),
        (2, "SP", 1),
        (3, None, 1),
        (3, "RJ", 1),
    ]


def test_tax_regime_membership_counts_overlaps_once_and_excludes_periods_ending_dec_31(
    spark, make_lake
):
    periods = [
        ("A", "20210301", "20221231"),
        ("B", "20210101", "00000000"),
        ("B", "20220101", "20230630"),
    ]
    periods += [("C", "20220501", "20220430"), ("D", "20210230", None)]
    rows = [
        dict(zip(("cnpj_basico", "dt_opcao_simples", "dt_exclusao_simples"), period))
        for period in periods
    ]
    lake = make_lake(simples=[*rows, {"cnpj_basico": "A", "dt_opcao_mei": "20231231"}])
    assert collect_sorted_rows(reports.tax_regime_membership(spark, lake)) == [
        ("mei", 2023, 1, 0, 1),
        ("simples", 2021, 2, 0, 2),
        ("simples", 2022, 1, 1, 1),
        ("simples", 2023, 0, 1, 1),
    ]


def test_closure_reasons_computes_shares_and_exact_medians(spark, make_lake):
    closures = [
        ("A", "20200101", "01"),
        ("A", "20200101", "01"),
        ("B", "20200110", "01"),
        ("C", "20200111", None),
    ]
    closures += [("D", "20200105", "99"), ("E", "20200112", "01")]
    closed_rows = [
        make_establishment(company, "08", dt_situacao_cadastral="20200111")
        | {
            "dt_inicio_atividade": start_date,
            "cod_motivo_situacao_cadastral": reason_code,
        }
        for company, start_date, reason_code in closures
    ]
    labels = [
        {"cod": "01", "lista": "motivo", "descricao": "WOUND UP"},
        {"cod": "99", "lista": "pais", "descricao": "ELSEWHERE"},
    ]
    assert collect_sorted_rows(
        reports.closure_reasons(
            spark, make_lake(estabelecimentos=closed_rows, codigos=labels)
        )
    ) == [
        (2020, None, None, 1, 0.25, 0.0),
        (2020, "01", "WOUND UP", 2, 0.5, 5.5),
        (2020, "99", None, 1, 0.25, 6.0),
    ]


def test_successors_match_on_partner_municipality_and_activity_within_one_year(
    spark, make_lake
):
    def make_office_row(company: int, status: str, **columns: str) -> dict:
        defaults = {
            "identificador": "1",
            "municipio": "0001",
            "cod_cnae_fiscal_principal": "7",
        }
        return make_establishment(f"{company:08d}", status) | defaults | columns

    offices = [
        make_office_row(1, "08", dt_situacao_cadastral="20210101"),
        make_office_row(2, "08", dt_situacao_cadastral="20210301"),
        make_office_row(3, "02", dt_inicio_atividade="20210301"),
        make_office_row(4, "02", dt_inicio_atividade="20220301"),
        make_office_row(5, "02", dt_inicio_atividade="20220302"),
        make_office_row(6, "02", dt_inicio_atividade="20210301", municipio="0002"),
        make_office_row(7, "02", dt_inicio_atividade="20210301"),
    ]
    partners = [
        *(make_person_partner("ANA", company) for company in range(1, 7)),
        make_person_partner("RUI", 7),
    ]
    lake = make_lake(estabelecimentos=offices, socios=partners)
    assert collect_sorted_rows(network.successor_companies(spark, lake)) == [
        ("00000003", 2, "00000002", 0),
        ("00000004", 1, "00000002", 365),
    ]


def test_activity_pairs_for_large_basket_are_distributed_across_partitions(spark):
    basket_df = spark.sql("SELECT sequence(1, 3000) AS activities, 1 AS weight")
    partition_counts = collect_sorted_rows(
        generate_activity_pairs(basket_df, 3000)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert sum(pair_count for _, pair_count in partition_counts) == 3000 * 2999 // 2
    assert max(pair_count for _, pair_count in partition_counts) < 3000 * 2999 // 6
