"""Test that streaming results are independent of input order, micro-batch boundaries and restarts."""

import random
from datetime import datetime

import pytest

from firmlake import streaming
from firmlake.operators import buckets
from firmlake.plans.fact.build import FactLookups
from firmlake.sinks.versioned import VersionedTable
from firmlake.sql import load_statement
from tests.support.archives import parse_valid_records, read_archive, get_target_table
from tests.support.compare import assert_same_as_sql, sort_rows, collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.graphs import build_adjacency
from tests.support.lakes import add_file, read_table_rows
from tests.support.odd_lake import generate_edge_case_tables
from tests.support.plans import rows_scanned, stored_steps


@pytest.fixture
def run_interrupted(spark, make_lake, configure, tmp_path):
    """Run a job on three files of randomly ordered edge-case rows, failing it before and after a write completes."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def run(job, source: str, folder: str):
        tables = generate_edge_case_tables()
        rows = random.Random(0).sample(tables[source], len(tables[source]))
        lake = make_lake(**tables | {source: rows[0::3]})
        with stopped_at(folder, finished=True):
            job(spark, lake, str(tmp_path), files_per_batch=1)
        add_file(lake, source, rows[1::3])
        with stopped_at(folder):
            job(spark, lake, str(tmp_path), files_per_batch=1)
        add_file(lake, source, rows[2::3])
        return job(spark, lake, str(tmp_path), files_per_batch=1)

    return run


@pytest.mark.parametrize(
    ("job", "source", "folder"),
    [
        (
            streaming.stream_establishment_state,
            "estab_updates",
            "changed_establishments",
        ),
        (streaming.stream_fact_feed, "estab_updates", "fact_feed"),
        (streaming.stream_daily_update_counts, "estab_updates", "daily_update_counts"),
        (streaming.stream_status_transitions, "estab_updates", "status_transitions"),
        (streaming.stream_new_publications, "landing_runs", "releases"),
    ],
)
def test_output_is_exactly_once_across_restarts_and_batches(
    run_interrupted, odd_lake, job, source, folder
):
    assert_same_as_sql(
        run_interrupted(job, source, folder), odd_lake, load_statement(job.__name__)
    )


def partner_lists(archives: list[dict]) -> list[tuple]:
    records_by_company = build_adjacency(
        (record.fields[0], record.fields)
        for record in parse_valid_records(archives, "socios")
    )
    return sort_rows(
        (
            company,
            *(
                ",".join(sorted({fields[index] for fields in rows} - {None}))
                for index in (2, 3, 1)
            ),
        )
        for company, rows in records_by_company.items()
        if company
    )


def test_partner_lists_include_records_from_all_archives(spark, sample_lake):
    expected = partner_lists(read_table_rows(sample_lake, "landed_archives"))
    assert (
        collect_sorted_rows(streaming.stream_partner_archives(spark, sample_lake))
        == expected
        != []
    )


def test_partner_archives_accumulate_and_invalid_input_is_quarantined_once(
    spark, run_interrupted, odd_lake, tmp_path
):
    archives = [
        archive
        for archive in read_table_rows(odd_lake, "landed_archives")
        if get_target_table(archive) == "socios"
    ]
    actual_df = run_interrupted(
        streaming.stream_partner_archives, "landed_archives", "landed_partners"
    )
    assert collect_sorted_rows(actual_df) == partner_lists(archives)
    rejected_count = sum(
        1 if lines is None else lines.count(None)
        for lines in map(read_archive, archives)
    )
    assert (
        VersionedTable(spark, f"{tmp_path}/silver/landed_partners_quarantine")
        .read()
        .count()
        == rejected_count
    )


def test_single_row_batch_prunes_prepared_lookup_scans(
    spark, large_lake, configure, monkeypatch
):
    monkeypatch.setattr(buckets, "SORTED_FROM_BYTES", 0)
    configure({"spark.sql.adaptive.enabled": "false"})
    lookups = FactLookups.read(spark, large_lake)
    prepared_lookups = lookups.prepared()
    company = lookups.socios.first().cnpj_basico
    with stored_steps() as steps:
        filtered_lookups = prepared_lookups.narrowed_to(
            spark.sql("SELECT :company AS cnpj_basico", {"company": company})
        )
    assert collect_sorted_rows(filtered_lookups.socios) == collect_sorted_rows(
        lookups.socios.where(lookups.socios.cnpj_basico == company)
    )
    assert (
        len(steps) == 3 and max(map(rows_scanned, steps)) < lookups.empresas.count() / 5
    )


def update(day: int, status: str | None) -> dict:
    """Build an update record for a fixed establishment. A status of None marks a deletion."""
    key = {"update_id": day, "cnpj_basico": "1", "cnpj_ordem": "0001"}
    return key | {
        "changed_at": datetime(2024, 1, day),
        "removed": status is None,
        "situacao_cadastral": status,
    }


def test_only_newer_update_restores_deleted_establishment(spark, make_lake, tmp_path):
    lake = make_lake()
    for day, status, expected in [
        (1, "02", [(1,)]),
        (5, None, []),
        (3, "03", []),
        (7, "02", [(7,)]),
    ]:
        add_file(lake, "estab_updates", [update(day, status)])
        assert (
            collect_sorted_rows(
                streaming.stream_establishment_state(spark, lake, str(tmp_path)),
                "update_id",
            )
            == expected
        )


def test_late_update_retracts_invalidated_transition(spark, make_lake, tmp_path):
    lake = make_lake(estabelecimentos=[update(1, "02")])
    for day in (9, 5):
        add_file(lake, "estab_updates", [update(day, "08")])
        transitions_df = streaming.stream_status_transitions(spark, lake, str(tmp_path))
        assert collect_sorted_rows(
            transitions_df, "update_id", "old_status", "new_status"
        ) == [(day, "02", "08")]
