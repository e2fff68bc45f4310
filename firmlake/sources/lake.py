"""Locate the input tables and read them with their declared schemas."""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from firmlake.sinks.versioned import VersionedTable
from firmlake.sources.archives import list_zip_files
from firmlake.sources.schemas import COLUMN_ALIASES, NUMERIC_CODE_WIDTHS, SCHEMAS
from firmlake.workspace import path_exists

# Formats supported in addition to Spark's: a table in the session catalog, a versioned table that this
# library's jobs append to or merge into, and a directory tree of ZIP files read as a table of archives.
CATALOG = "catalog"
VERSIONED = "versioned"
LANDING_AREA = "landing_area"

# Spark file formats, grouped by whether the files embed their schema.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")
_SCHEMALESS_FORMATS = ("csv", "json")


class SchemaError(ValueError):
    """Raised when an input table is missing a column or has an incompatible column type."""


@dataclass(frozen=True)
class Location:
    """A table's path and format: one of the three custom formats above or any the session can read.

    ``options`` are passed to the Spark reader, for example ``encoding`` and ``sep`` for CSV files.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Lake:
    """Input table locations, which default to ``<root>/<name>.parquet`` unless overridden in ``tables``."""

    root: str
    tables: Mapping[str, Location] = field(default_factory=dict)


# Jobs accept either a Lake or its root path.
LakeOrPath = Lake | str


def get_table_location(lake: LakeOrPath, name: str) -> Location:
    """Return the location of the named table."""
    if not isinstance(lake, Lake):
        lake = Lake(str(lake))
    return lake.tables.get(name) or Location(f"{lake.root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, lake: LakeOrPath, name: str) -> DataFrame:
    """Read the named table with its declared schema. Landing areas have a ``path`` column instead of ``content``."""
    location = get_table_location(lake, name)
    if location.format == LANDING_AREA:
        return list_zip_files(spark, location.path)
    return conform_to_schema(_read_raw_table(spark, location, name), name)


def has_table(spark: SparkSession, lake: LakeOrPath, name: str) -> bool:
    """Return whether the table has a configured location or exists at the default path."""
    return (isinstance(lake, Lake) and name in lake.tables) or path_exists(
        spark, get_table_location(lake, name).path
    )


def stream_table(
    spark: SparkSession, lake: LakeOrPath, name: str, files_per_batch: int
) -> DataFrame:
    """Read the named table as a stream of both existing and newly arriving files."""
    location = get_table_location(lake, name)
    if location.format in (VERSIONED, LANDING_AREA):
        raise ValueError(
            f"{name} can't be streamed: files in the format {location.format} get replaced"
        )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **location.options
    )
    if location.format == CATALOG:
        return conform_to_schema(reader.table(location.path), name)
    path = location.path
    if location.format in _SELF_DESCRIBING_FORMATS + _SCHEMALESS_FORMATS:
        # File stream sources require an explicit schema and accept a single file only as a glob pattern.
        parent, slash, basename = path.rstrip("/").rpartition("/")
        reader = reader.schema(_infer_file_schema(spark, location, name))
        path = f"{parent}{slash}{{{basename}}}"
    return conform_to_schema(reader.load(path, format=location.format), name)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to the named table's declared schema, or raise :class:`SchemaError`.

    Columns are matched case-insensitively by name or alias. A missing column is an error, because
    filling it with nulls would silently produce empty results downstream.
    """
    expected_schema = SCHEMAS[name]
    if df.schema == expected_schema:
        return df
    source_fields = {
        _normalize_column_name(column.name): column for column in df.schema
    }
    missing_columns = [
        column for column in expected_schema.names if column not in source_fields
    ]
    if missing_columns:
        raise SchemaError(f"{name} lacks the columns {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f"{_build_cast_expr(name, source_fields[column.name], column.dataType)} AS {column.name}"
            for column in expected_schema
        )
    )


def _read_raw_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    if location.format == CATALOG:
        return spark.read.options(**location.options).table(location.path)
    if location.format == VERSIONED:
        return VersionedTable(spark, location.path).read()
    schema = SCHEMAS[name] if location.format in _SCHEMALESS_FORMATS else None
    return spark.read.load(location.path, location.format, schema, **location.options)


def _infer_file_schema(
    spark: SparkSession, location: Location, name: str
) -> StructType:
    """Infer the schema from existing files, falling back to the declared schema if the folder is empty."""
    try:
        return _read_raw_table(spark, location, name).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return SCHEMAS[name]


def _normalize_column_name(name: str) -> str:
    normalized = unicodedata.normalize("NFC", name).lower()
    return COLUMN_ALIASES.get(normalized, normalized)


def _build_cast_expr(
    table: str, source_field: StructField, target_type: DataType
) -> str:
    """Build a SQL expression that losslessly casts ``source_field`` to ``target_type``."""
    column = f"`{source_field.name}`"
    source_type = source_field.dataType
    width = NUMERIC_CODE_WIDTHS.get((table, _normalize_column_name(source_field.name)))
    if source_type == target_type:
        return column
    if isinstance(source_type, IntegralType) and target_type == LongType():
        return f"CAST({column} AS BIGINT)"
    if isinstance(source_type, IntegralType) and width:
        return f"IF({column} IS NULL, NULL, format_string('%0{width}d', {column}))"
    if source_type == TimestampType() and target_type == TimestampNTZType():
        return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    raise SchemaError(
        f"{table}.{source_field.name} is {source_type.simpleString()}, not {target_type.simpleString()}"
    )
