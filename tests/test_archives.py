"""Tests for loading landed ZIP archives, checked against a line-by-line reference parser."""

import re
from collections import Counter
from datetime import date, datetime
from itertools import pairwise

import pytest

from firmlake import Lake, Location
from firmlake.operators import joins
from firmlake.plans.fact import (
    company_size_class,
    landed_release_fact,
    registry_fact,
    size_class_migration,
)
from firmlake.plans.landing import duplicate_archives
from firmlake.plans.silver import (
    archives_to_silver,
    code_list_archive_load,
    company_archive_merge,
    establishment_archive_load,
    partner_changes,
)
from firmlake.plans.silver.loading import get_silver_locations
from firmlake.sinks.versioned import VersionedTable
from firmlake.sources.archives import (
    CODE_LISTS,
    read_archive_lines,
    read_archive_lines_by_id,
)
from firmlake.sources.lake import LANDING_AREA, read_table
from firmlake.sources.schemas import SCHEMAS
from firmlake.workspace import materialize
from tests.support.archives import (
    FIELD_COUNTS,
    parse_valid_records,
    read_archive,
    format_record_line,
    get_target_table,
    make_zip,
)
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.graphs import build_adjacency
from tests.support.lakes import add_file, read_table_rows
from tests.support.plans import rows_scanned


def log_entry(archive: dict) -> tuple:
    target = get_target_table(archive)
    lines = read_archive(archive) if target else None
    if lines is None:
        return (
            archive["archive_id"],
            target,
            "unreadable" if target else "skipped",
            0,
            0,
        )
    return (
        archive["archive_id"],
        target,
        "loaded",
        len(lines) - lines.count(None),
        lines.count(None),
    )


def assert_loaded_once(spark, lake: str, output: str) -> None:
    archives = read_table_rows(lake, "landed_archives")
    expected_log = sort_rows(map(log_entry, archives))
    assert collect_sorted_rows(archives_to_silver(spark, lake, output)) == expected_log
    for table in FIELD_COUNTS:
        loaded_df = read_table(spark, Lake(lake, get_silver_locations(output)), table)
        assert collect_sorted_rows(loaded_df) == sort_rows(
            record.fields for record in parse_valid_records(archives, table)
        )
    quarantine_df = VersionedTable(spark, f"{output}/silver/load_quarantine").read()
    expected_counts = {
        (archive_id,): rejected + (status == "unreadable")
        for archive_id, _, status, _, rejected in expected_log
    }
    assert Counter(collect_sorted_rows(quarantine_df, "archive_id")) == Counter(
        expected_counts
    )


def make_company_archive(archive_id: int, content: bytes) -> dict:
    return {
        "archive_id": archive_id,
        "folder": "Empresas",
        "landed_at": datetime(2024, 1, 1),
        "content": content,
    }


def test_every_line_is_loaded_to_silver_or_quarantined(spark, lake, tmp_path):
    assert_loaded_once(spark, lake, str(tmp_path))


@pytest.mark.parametrize(
    ("folder", "finished"), [("socios", False), ("load_log", False), ("load_log", True)]
)
def test_restart_loads_each_archive_exactly_once(
    spark, odd_lake, make_lake, tmp_path, folder, finished
):
    archives = read_table_rows(odd_lake, "landed_archives")
    lake = make_lake(landed_archives=archives[:30])
    with stopped_at(folder, finished):
        archives_to_silver(spark, lake, str(tmp_path))
    add_file(lake, "landed_archives", archives[30:])
    assert_loaded_once(spark, lake, str(tmp_path))


def test_establishment_load_includes_archive_id_and_line_number(spark, lake):
    records = parse_valid_records(
        read_table_rows(lake, "landed_archives"), "estabelecimentos"
    )
    expected = sort_rows(
        (record.archive_id, record.line_no, *record.fields) for record in records
    )
    assert (
        collect_sorted_rows(establishment_archive_load(spark, lake)) == expected != []
    )


def test_company_merge_upserts_latest_record_idempotently_after_failure(
    spark, lake, tmp_path
):
    records = parse_valid_records(read_table_rows(lake, "landed_archives"), "empresas")
    latest_by_key = {record.fields[0]: record for record in records if record.fields[0]}
    existing_rows = [tuple(row.values()) for row in read_table_rows(lake, "empresas")]
    existing_keys = {row[0] for row in existing_rows}
    unchanged = [
        (*row, "kept", None) for row in existing_rows if row[0] not in latest_by_key
    ]
    upserted = [
        (
            *record.fields,
            "updated" if key in existing_keys else "inserted",
            record.archive_id,
        )
        for key, record in latest_by_key.items()
    ]
    with stopped_at("current_companies_quarantine"):
        company_archive_merge(spark, lake, str(tmp_path))
    for _ in range(2):
        assert collect_sorted_rows(
            company_archive_merge(spark, lake, str(tmp_path))
        ) == sort_rows(unchanged + upserted)


def test_landed_release_fact_matches_fact_built_from_latest_records(
    spark, lake, make_lake
):
    archives = read_table_rows(lake, "landed_archives")

    def get_latest_records(table: str, key_length: int) -> list[dict]:
        by_key = {
            record.fields[:key_length]: record.fields
            for record in parse_valid_records(archives, table)
        }
        return [
            dict(zip(SCHEMAS[table].names, fields))
            for key, fields in by_key.items()
            if None not in key
        ]

    partners = parse_valid_records(archives, "socios")
    latest_dates = {record.fields[0]: record.landed_at.date() for record in partners}
    current_partners = [
        record.fields
        for record in partners
        if record.landed_at.date() == latest_dates[record.fields[0]]
    ]
    crosswalk_rows = sorted(
        (row for row in read_table_rows(lake, "mun_ibge") if row["cd7_ibge"]),
        key=lambda row: row["cd7_ibge"],
    )
    current_lake = make_lake(
        estabelecimentos=get_latest_records("estabelecimentos", 2),
        empresas=get_latest_records("empresas", 1),
        simples=get_latest_records("simples", 1),
        socios=[
            dict(zip(SCHEMAS["socios"].names, fields)) for fields in current_partners
        ],
        mun_ibge=list(
            {row["cd_reg"]: row for row in reversed(crosswalk_rows)}.values()
        ),
        municipios=read_table_rows(lake, "municipios"),
    )
    assert (
        collect_sorted_rows(landed_release_fact(spark, lake))
        == collect_sorted_rows(registry_fact(spark, current_lake))
        != []
    )


def test_archive_lines_are_independent_of_block_size(spark, odd_lake):
    archives_df = read_table(spark, odd_lake, "landed_archives")
    assert collect_sorted_rows(
        read_archive_lines(archives_df, block_bytes=7)
    ) == collect_sorted_rows(read_archive_lines(archives_df))


def test_single_corrupt_byte_makes_entire_archive_unreadable(spark, make_lake):
    valid_zip = make_zip(
        format_record_line(*"12345"), format_record_line(*"1234", "LAST"), compression=0
    )
    # The corruption is synthetic.
    lake = make_lake(
        landed_archives=[
            make_company_archive(1, valid_zip),
            make_company_archive(2, valid_zip.replace(b"LAST", b"LOST")),
        ]
    )
    lines_df = read_archive_lines(read_table(spark, lake, "landed_archives"))
    assert collect_sorted_rows(lines_df, "archive_id", "outcome") == [
        (1, "good"),
        (1, "good"),
        (2, "unreadable"),
    ]


def test_long_value_is_not_truncated(spark, make_lake):
    name = 'AÇÃO "X"; \\' * 100_000
    lake = make_lake(
        landed_archives=[
            make_company_archive(
                1, make_zip(format_record_line("1", name, None, None, None))
            )
        ]
    )
    assert collect_sorted_rows(
        company_archive_merge(spark, lake), "razao_social_nome_empresarial"
    ) == [(name,)]


def test_landing_directory_can_be_read_as_archive_table(spark, tmp_path):
    folder = tmp_path / "RAW" / "Empresas"
    folder.mkdir(parents=True)
    (folder / "REG_EMPRESAS_0.zip").write_bytes(
        make_zip(format_record_line(*"12345") + "\ncut")
    )
    (folder / "REG_EMPRESAS_1.zip").write_bytes(b"")
    lake = Lake(
        "unused", {"landed_archives": Location(str(tmp_path / "RAW"), LANDING_AREA)}
    )
    for _ in range(2):
        log_df = archives_to_silver(spark, lake, f"{tmp_path}/out").drop("archive_id")
        assert collect_sorted_rows(log_df) == [
            ("empresas", "loaded", 1, 1),
            ("empresas", "unreadable", 0, 0),
        ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_incremental_load_skips_old_files_and_does_not_shuffle_archive_content(
    spark, make_lake, configure, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", broadcast_rows)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    content = make_zip(format_record_line(*"12345"))
    lake = make_lake(
        landed_archives=[
            make_company_archive(archive_id, content) for archive_id in range(0, 200, 2)
        ]
    )
    add_file(
        lake,
        "landed_archives",
        [make_company_archive(archive_id, content) for archive_id in (1, 99, 199)],
    )
    ids_df = materialize(spark.sql("VALUES (1L), (199L)").toDF("archive_id"))
    lines_df = read_archive_lines_by_id(
        read_table(spark, lake, "landed_archives"), ids_df
    )
    assert (
        collect_sorted_rows(lines_df, "archive_id") == [(1,), (199,)]
        and rows_scanned(lines_df) < 10
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        lines_df._jdf.queryExecution(), "formatted"
    )
    assert re.search(r"Exchange\nInput.*block", plan) and not re.search(
        r"Exchange\nInput.*content", plan
    )


def test_duplicate_detection_only_considers_loadable_archives(spark, lake):
    first_ids, expected = {}, []
    for archive in sorted(
        read_table_rows(lake, "landed_archives"),
        key=lambda row: (row["landed_at"], row["archive_id"]),
    ):
        if get_target_table(archive) and read_archive(archive) is not None:
            first_id = first_ids.setdefault(
                (get_target_table(archive), archive["content"]), archive["archive_id"]
            )
            expected += [(archive["archive_id"], len(archive["content"]), first_id)] * (
                first_id != archive["archive_id"]
            )
    actual = collect_sorted_rows(
        duplicate_archives(spark, lake), "archive_id", "size_bytes", "first_archive_id"
    )
    assert actual == sorted(expected) != []


def test_partner_changes_compares_consecutive_snapshots(spark, lake):
    baseline_rows = [
        (date.min, *row.values()) for row in read_table_rows(lake, "socios")
    ]
    records = parse_valid_records(read_table_rows(lake, "landed_archives"), "socios")
    landed_rows = [(record.landed_at.date(), *record.fields) for record in records]
    snapshots = build_adjacency(
        ((company, snapshot_date), (name or None, document or None))
        for snapshot_date, company, _, name, document, *_ in baseline_rows + landed_rows
        if company is not None
    )
    expected = [
        (
            *current_key,
            *partner,
            "joined" if partner in snapshots[current_key] else "left",
        )
        for previous_key, current_key in pairwise(sorted(snapshots))
        if previous_key[0] == current_key[0]
        for partner in snapshots[previous_key] ^ snapshots[current_key]
    ]
    assert (
        collect_sorted_rows(partner_changes(spark, lake)) == sort_rows(expected) != []
    )


def test_size_class_migration_uses_latest_landed_records(spark, lake, make_lake):
    baseline, landed = {}, {}
    for table in ("empresas", "simples"):
        baseline[table] = {
            row[0]: row
            for row in sort_rows(
                tuple(row.values()) for row in read_table_rows(lake, table)
            )
        }
        records = parse_valid_records(read_table_rows(lake, "landed_archives"), table)
        landed[table] = {
            record.fields[0]: record.fields for record in records if record.fields[0]
        }

    def get_size_classes(tables: dict) -> dict:
        rows = {
            name: [dict(zip(SCHEMAS[name].names, row)) for row in by_key.values()]
            for name, by_key in tables.items()
        }
        return dict(
            collect_sorted_rows(
                company_size_class(spark, make_lake(**rows)),
                "cnpj_basico",
                "nm_porte_obs",
            )
        )

    old_classes = get_size_classes(baseline)
    new_classes = get_size_classes(
        {table: baseline[table] | landed[table] for table in baseline}
    )
    transitions = build_adjacency(
        ((old_classes.get(company), size), company)
        for company, size in new_classes.items()
    )
    restated_companies = {*landed["empresas"], *landed["simples"]}
    expected = sort_rows(
        (*transition, len(companies), len(companies & restated_companies))
        for transition, companies in transitions.items()
    )
    assert collect_sorted_rows(size_class_migration(spark, lake)) == expected


def test_code_list_load_matches_sequential_reference(spark, sample_lake):
    list_names = {("Dimensoes", file): name for name, file in CODE_LISTS.items()}
    codes = {}
    latest_archive_ids = {}
    archives = read_table_rows(sample_lake, "landed_code_archives")
    for archive in sorted(
        archives, key=lambda row: (row["landed_at"], row["archive_id"])
    ):
        name = list_names.get((archive["folder"], archive["file_name"]))
        for code, label in filter(None, read_archive(archive, width=2) or []):
            if name and code:
                codes[name, code], latest_archive_ids[name] = (
                    label,
                    archive["archive_id"],
                ), archive["archive_id"]
    expected = sort_rows(
        (*key, *entry, entry[1] != latest_archive_ids[key[0]])
        for key, entry in codes.items()
    )
    assert (
        collect_sorted_rows(code_list_archive_load(spark, sample_lake))
        == expected
        != []
    )


def test_code_list_load_retains_retired_codes_and_invalid_files_retire_none(
    spark, make_lake, tmp_path
):
    # The corruption is synthetic.
    files = [
        (9, 1, "PAIS", make_zip('"1";"OLD"\n"2";"GONE"\n"01";"PADDED"')),
        (
            3,
            2,
            "PAIS",
            make_zip('"1";"FIRST"\n"01";"KEPT"', '"1";""\n"";"NO CODE"\n"cut'),
        ),
        (4, 3, "PAIS", b"not a ZIP"),
        (5, 3, "PAIS", make_zip('"";"NO CODE"')),
        (6, 3, "MUNICIPIOS", make_zip('"1";" S""; PAULO"')),
        (7, 3, "OTHER", make_zip('"1";"SKIPPED"')),
    ]
    archives = [
        {
            "archive_id": archive_id,
            "folder": "Dimensoes",
            "file_name": f"DIM_REG_{name}.zip",
            "content": content,
        }
        | {"landed_at": datetime(2024, month, 1)}
        for archive_id, month, name, content in files
    ]
    lake = make_lake(landed_code_archives=archives)
    with stopped_at("codigos"):
        code_list_archive_load(spark, lake, str(tmp_path))
    assert collect_sorted_rows(code_list_archive_load(spark, lake, str(tmp_path))) == [
        ("municipio", "1", ' S"; PAULO', 6, False),
        ("pais", "01", "KEPT", 3, False),
        ("pais", "1", None, 3, False),
        ("pais", "2", "GONE", 9, True),
    ]
    municipalities_df, codes_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/silver/{name}")
        for name in ("municipios", "codigos", "code_lists_quarantine")
    )
    assert (municipalities_df.schema, municipalities_df.count()) == (
        SCHEMAS["municipios"],
        1,
    )
    assert (codes_df.schema, codes_df.count()) == (SCHEMAS["codigos"], 3)
    expected_quarantine = [
        (3, "no_code"),
        (3, "rejected"),
        (4, "unreadable"),
        (5, "no_code"),
    ]
    assert (
        collect_sorted_rows(quarantine_df, "archive_id", "outcome")
        == expected_quarantine
    )
