"""Tests for building, publishing and refreshing the establishment fact table."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from firmlake import Lake, Location
from firmlake.plans import fact
from firmlake.plans.fact.build import FACT_COLUMNS, MANAGED_TABLE
from firmlake.plans.quality import establishment_validation
from firmlake.plans.silver import establishment_upsert
from firmlake.sources.lake import read_table
from firmlake.sql import load_statement
from tests.support.compare import assert_same_as_sql, executed_plan, collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.lakes import add_file
from tests.support.odd_lake import page


def make_establishment(company: str, branch_number: int = 1) -> dict:
    return {
        "cnpj_basico": company,
        "cnpj_ordem": f"{branch_number:04d}",
        "cnpj_dv": "00",
    }


def test_partner_lists_distinguish_no_partners_from_unnamed_partners(spark, make_lake):
    partner_names = [
        ("2", None),
        ("3", "b"),
        ("3", "a"),
        ("3", "a"),
        ("4", ""),
        ("4", "A, FILHO"),
    ]
    lake = make_lake(
        estabelecimentos=[make_establishment(company) for company in "1234"],
        socios=[
            {"cnpj_basico": company, "nome_socio": name}
            for company, name in partner_names
        ],
    )
    actual = collect_sorted_rows(
        fact.registry_fact(spark, lake), "nu_cnpj_raiz", "nome_socios"
    )
    assert actual == [("1", None), ("2", ""), ("3", "a,b"), ("4", ",A, FILHO")]


def test_large_tables_are_shuffled_once_and_only_lookup_tables_are_broadcast(
    spark, sample_lake
):
    fact_df = fact.registry_fact(spark, sample_lake)
    fact_df.collect()
    plan = executed_plan(fact_df)
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["municipio"] * 2
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["cnpj_basico"] * 4
    assert "capital_social" not in plan and "Python" not in plan and "Arrow" not in plan


def test_skewed_company_key_is_distributed_across_partitions(
    spark, make_lake, cluster_like
):
    rows = [make_establishment("1", number) for number in range(3000)] + [
        make_establishment(str(key)) for key in range(2, 1002)
    ]
    lake = make_lake(empresas=[{"cnpj_basico": "1"}])
    for file_index in range(4):
        add_file(lake, "estabelecimentos", rows[file_index::4])
    partition_ids = [
        partition_id
        for partition_id, *_ in fact.registry_fact(spark, lake)
        .select(F.spark_partition_id(), "*")
        .collect()
    ]
    assert len(partition_ids) == 4000
    assert max(map(partition_ids.count, set(partition_ids))) < 1500


def test_fact_is_published_to_gold_and_managed_table_and_survives_failed_rerun(
    spark, odd_lake, empty_lake, tmp_path
):
    expected = collect_sorted_rows(fact.registry_fact(spark, odd_lake))
    assert (
        collect_sorted_rows(fact.registry_fact_build(spark, odd_lake, str(tmp_path)))
        == expected
    )
    with stopped_at("registry_fact"):
        fact.registry_fact_build(spark, empty_lake, str(tmp_path))
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/gold/registry_fact"))
        == expected
    )

    assert (
        collect_sorted_rows(fact.registry_fact_build(spark, odd_lake, str(tmp_path)))
        == expected
    )
    assert collect_sorted_rows(spark.table(MANAGED_TABLE)) == expected
    assert spark.catalog.getTable(MANAGED_TABLE).tableType == "MANAGED"
    assert collect_sorted_rows(spark.table("simples")) == collect_sorted_rows(
        read_table(spark, odd_lake, "simples")
    )


def test_incremental_refresh_keeps_gold_files_and_managed_table_in_sync(
    spark, odd_lake, tmp_path
):
    fact.registry_fact_build(spark, odd_lake, str(tmp_path), format="orc")
    fact.fact_incremental_refresh(spark, odd_lake, str(tmp_path), format="orc")
    gold_df = spark.read.orc(f"{tmp_path}/gold/registry_fact", recursiveFileLookup=True)
    assert gold_df.columns == list(FACT_COLUMNS) and collect_sorted_rows(
        gold_df
    ) == collect_sorted_rows(spark.table(MANAGED_TABLE))
    assert_same_as_sql(gold_df, odd_lake, load_statement("fact_incremental_refresh"))


def test_gated_refresh_skips_gold_write_when_gate_is_closed(spark, make_lake, tmp_path):
    lake = make_lake(
        estabelecimentos=[make_establishment("1")],
        landing_runs=[
            {"run_id": 1, "arquivo": "*", "html": page("05/01/2024", "EMPRE.zip")}
        ],
        landing_files=[
            {
                "run_id": 1,
                "dir_path": "/RAW/Empresas/",
                "modified_at": datetime(2024, 1, 5),
            }
        ],
    )
    assert collect_sorted_rows(fact.gated_fact_refresh(spark, lake, str(tmp_path))) == [
        (1, 0, 0, 0, False, None)
    ]
    assert not (tmp_path / "gold").exists()
    messages_df = spark.read.parquet(f"{tmp_path}/landing/gate_messages")
    assert collect_sorted_rows(messages_df) == [(1, 1, 0, '{"continue": "0"}')]


def test_gated_refresh_propagates_stage_failure_and_completes_on_restart(
    spark, odd_lake, tmp_path
):
    with stopped_at("registry_fact"):
        fact.gated_fact_refresh(spark, odd_lake, str(tmp_path))
    summary_df = fact.gated_fact_refresh(spark, odd_lake, str(tmp_path))
    assert_same_as_sql(summary_df, odd_lake, load_statement("gated_fact_refresh"))


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (fact.fact_incremental_refresh, "registry_fact"),
        (establishment_upsert, "current_establishments"),
    ],
)
def test_updates_are_idempotent_across_reruns_and_failures(
    spark, odd_lake, tmp_path, job, folder
):
    with stopped_at(folder, finished=True):
        job(spark, odd_lake, str(tmp_path))
    with stopped_at(folder):
        job(spark, odd_lake, str(tmp_path))
    job(spark, odd_lake, str(tmp_path))
    assert_same_as_sql(
        job(spark, odd_lake, str(tmp_path)), odd_lake, load_statement(job.__name__)
    )


def test_export_is_partitioned_by_state_and_overwrites_previous_output(
    spark, odd_lake, make_lake, tmp_path
):
    fact.labelled_state_export(spark, odd_lake, str(tmp_path))
    lake = make_lake(
        estabelecimentos=[
            make_establishment("1") | {"uf": "ZZ"},
            make_establishment("2") | {"uf": "zz"},
        ]
    )
    assert collect_sorted_rows(
        fact.labelled_state_export(spark, lake, str(tmp_path)), "state"
    ) == [("UNKNOWN",), ("ZZ",)]
    partition_dirs = (tmp_path / "gold" / "state_export").rglob("state=*")
    assert sorted(path.name for path in partition_dirs) == ["state=UNKNOWN", "state=ZZ"]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, lake, tmp_path):
    establishment_validation(spark, lake, str(tmp_path))
    valid_path = f"{tmp_path}/silver/valid_establishments"
    valid_df = read_table(
        spark,
        Lake(lake, {"estabelecimentos": Location(valid_path)}),
        "estabelecimentos",
    )
    quarantine_df = spark.read.parquet(f"{valid_path}_quarantine").drop("failed")
    assert collect_sorted_rows(valid_df.union(quarantine_df)) == collect_sorted_rows(
        read_table(spark, lake, "estabelecimentos")
    )
