"""Tests for locating input tables and conforming them to their declared schemas."""

from datetime import datetime

import pytest

from firmlake import Lake, Location
from firmlake.sources.lake import (
    CATALOG,
    VERSIONED,
    SchemaError,
    conform_to_schema,
    read_table,
    stream_table,
)
from firmlake.sources.schemas import SCHEMAS
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "spelling", ["COD_CNAE_FISCAL_SECUNDÁRIA", "cod_cnae_fiscal_secundária"]
)
def test_accented_column_name_is_normalized(spark, odd_lake, spelling):
    original_df = read_table(spark, odd_lake, "estabelecimentos")
    accented_df = original_df.toDF(
        *map(str.upper, original_df.columns)
    ).withColumnRenamed("cod_cnae_fiscal_secundaria", spelling)
    conformed_df = conform_to_schema(accented_df, "estabelecimentos")
    assert conformed_df.schema == SCHEMAS["estabelecimentos"]
    assert collect_sorted_rows(conformed_df) == collect_sorted_rows(original_df)


def test_numeric_codes_are_zero_padded(spark):
    source_df = spark.createDataFrame(
        [(1, 1100015, "x"), (None, None, "y")],
        "cd_reg int, cd7_ibge long, other string",
    )
    assert collect_sorted_rows(conform_to_schema(source_df, "mun_ibge")) == [
        (None, None),
        ("0001", "1100015"),
    ]


def test_timezone_aware_timestamps_are_read_as_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    source_df = spark.sql(
        "SELECT 1 AS run_id, '/' AS dir_path, 'a' AS file_name, 2 AS size_bytes,"
        " TIMESTAMP '2024-01-04 23:30:00Z' AS modified_at"
    )
    assert collect_sorted_rows(conform_to_schema(source_df, "landing_files")) == [
        (1, "/", "a", 2, datetime(2024, 1, 4, 23, 30))
    ]


def test_missing_or_mistyped_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="lacks the columns descricao"):
        conform_to_schema(spark.sql("SELECT '0001' AS cod"), "municipios")
    with pytest.raises(SchemaError, match="municipios.descricao is int, not string"):
        conform_to_schema(
            spark.sql("SELECT '0001' AS cod, 1 AS descricao"), "municipios"
        )


def test_reads_csv_table_with_options_and_declared_schema(spark, tmp_path):
    (tmp_path / "names.csv").write_bytes('"0001";"SÃO JOÃO"\n'.encode("iso-8859-1"))
    csv_location = Location(
        str(tmp_path / "names.csv"), "csv", {"encoding": "iso-8859-1", "sep": ";"}
    )
    assert collect_sorted_rows(
        read_table(spark, Lake("unused", {"municipios": csv_location}), "municipios")
    ) == [("0001", "SÃO JOÃO")]


def test_reads_catalog_table_by_name(spark):
    spark.sql("SELECT 'UM' AS DESCRICAO, '0001' AS COD").createOrReplaceTempView(
        "town_names"
    )
    lake = Lake("unused", {"municipios": Location("town_names", CATALOG)})
    assert collect_sorted_rows(read_table(spark, lake, "municipios")) == [
        ("0001", "UM")
    ]


def test_stream_table_validates_existing_files_and_format(spark, tmp_path):
    (tmp_path / "landing_runs.parquet").mkdir()
    assert (
        stream_table(spark, str(tmp_path), "landing_runs", 1).schema
        == SCHEMAS["landing_runs"]
    )
    spark.range(1).write.parquet(str(tmp_path / "estab_updates.parquet"))
    with pytest.raises(SchemaError, match="update_id"):
        stream_table(spark, str(tmp_path), "estab_updates", 1)
    with pytest.raises(ValueError, match="can't be streamed"):
        stream_table(
            spark,
            Lake("unused", {"socios": Location("unused", VERSIONED)}),
            "socios",
            1,
        )
