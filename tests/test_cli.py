"""Tests for the CLI, which reuses the test suite's SparkSession."""

import pytest

from firmlake.cli import main
from firmlake.jobs import JOBS
from firmlake.sinks.versioned import VersionedTable
from firmlake.sql import load_statement
from tests.support.compare import assert_same_as_sql
from tests.support.odd_lake import page


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_report_saves_copy_and_shows_rows(
    spark, odd_lake, empty_lake, tmp_path, capsys
):
    input_args = [
        "--lake",
        empty_lake,
        "--table",
        f"socios=parquet:{odd_lake}/socios.parquet",
    ]
    main(
        [
            "run",
            "partner_lists",
            *input_args,
            "--output",
            str(tmp_path),
            "--save",
            f"orc:{tmp_path}/copy",
            "--show",
            "1",
        ]
    )
    for output_df in (
        spark.read.parquet(f"{tmp_path}/results/partner_lists"),
        spark.read.orc(f"{tmp_path}/copy"),
    ):
        assert_same_as_sql(output_df, odd_lake, load_statement("partner_lists"))
    assert "nome_socios" in capsys.readouterr().out


def test_run_writes_job_table_to_output_directory(spark, odd_lake, tmp_path):
    main(["run", "establishment_upsert", "--lake", odd_lake, "--output", str(tmp_path)])
    output_df = VersionedTable(
        spark, f"{tmp_path}/silver/current_establishments"
    ).read()
    assert_same_as_sql(output_df, odd_lake, load_statement("establishment_upsert"))


def test_land_prints_gate_message(spark, empty_lake, tmp_path, capsys):
    (tmp_path / "RAW" / "Socios").mkdir(parents=True)
    (tmp_path / "index.html").write_text(page(None), encoding="utf-8")
    path_args = [
        "--lake",
        empty_lake,
        "--output",
        f"{tmp_path}/out",
        "--area",
        str(tmp_path),
    ]
    main(["land", *path_args, "--page", (tmp_path / "index.html").as_uri(), "--force"])
    assert capsys.readouterr().out == '{"continue": "1"}\n'


@pytest.mark.parametrize("table", ["unknown=parquet:/x", "socios=/x"])
def test_run_rejects_invalid_table_option(table):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "partner_lists",
                "--lake",
                "unused",
                "--output",
                "unused",
                "--table",
                table,
            ]
        )
