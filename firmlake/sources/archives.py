"""Extract lines and records from landed ZIP archives.

Spark has no ZIP codec, so each archive is stream-decompressed in Python into blocks of complete lines.
The blocks are then repartitioned so that splitting, validation and parsing run in the JVM across all
executors, even for a single large archive. Archive bytes come from either the ``content`` column or
the file at ``path``, and are never shuffled.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StructType

from firmlake.functions.files import parent_folder
from firmlake.functions.text import matches
from firmlake.operators.joins import is_broadcastable, lookup_join
from firmlake.sources.listing import list_tree
from firmlake.sources.schemas import SCHEMAS, schema_of
from firmlake.tasks import open_filesystem, register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each silver table to the predicate that selects its source archives.
SILVER_TABLES = {
    "empresas": "folder = 'Empresas'",
    "estabelecimentos": "folder = 'Estabelecimento'",
    "socios": "folder = 'Socios'",
    "simples": "folder = 'Dimensoes' AND file_name = 'DIM_REG_SIMPLES_NACIONAL.zip'",
}

# Maps each code list to its dimension file, a full snapshot of (code, label) records.
CODE_LISTS = {
    "pais": "DIM_REG_PAIS.zip",
    "cnae": "DIM_REG_ATRIBUTOS_CNAE.zip",
    "motivo": "DIM_REG_MOTIVO_SITUACAO.zip",
    "municipio": "DIM_REG_MUNICIPIOS.zip",
    "natureza": "DIM_REG_NATU_JUR.zip",
    "qualificacao": "DIM_REG_QUALI_SOCIOS.zip",
}

_TARGET_PREDICATES = SILVER_TABLES | {
    name: f"folder = 'Dimensoes' AND file_name = '{file}'"
    for name, file in CODE_LISTS.items()
}
_TARGET_COLUMNS = {name: SCHEMAS[name].names for name in SILVER_TABLES} | dict.fromkeys(
    CODE_LISTS, ["cod", "descricao"]
)

ENCODING = "iso-8859-1"
BLOCK_BYTES = 1 << 20

# A double-quoted field with inner quotes doubled. Possessive quantifiers avoid a stack overflow on long values.
_QUOTED_FIELD_PATTERN = '"([^"]*+(?:""[^"]*+)*+)"'

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_BLOCK_SCHEMA = schema_of(
    ("readable", BooleanType()), ("lines_before", LongType()), "block"
)


def list_zip_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ZIP files under ``root`` as archive rows without opening them. A re-downloaded file gets a new ID."""
    files = list_tree(spark, root).where("endswith(file_name, '.zip')")
    return files.select(
        F.xxhash64("dir_path", "file_name", "modified_at", "size_bytes").alias(
            "archive_id"
        ),
        parent_folder("dir_path").alias("folder"),
        "file_name",
        F.expr(
            "timestampadd(MICROSECOND, unix_micros(modified_at), TIMESTAMP_NTZ '1970-01-01') AS landed_at"
        ),
        F.concat("dir_path", "file_name").alias("path"),
    )


def target_table(tables: Collection[str] = tuple(SILVER_TABLES)) -> Column:
    """Return a column with each archive's target table, or null if it matches none of ``tables``."""
    return F.coalesce(
        *(F.when(F.expr(_TARGET_PREDICATES[table]), table) for table in tables)
    )


def read_archive_lines_by_id(archives: DataFrame, archive_ids: DataFrame) -> DataFrame:
    """Run :func:`read_archive_lines` on the archives listed in the materialized table ``archive_ids``.

    The scan is pruned to files that contain a requested archive. If the IDs are too large to broadcast, lines are
    filtered after extraction, because joining first would shuffle the archive bytes.
    """

    def filter_by_ids(df: DataFrame) -> DataFrame:
        return lookup_join(df, archive_ids, "archive_id", "left_semi")

    if "path" in archives.columns:
        return read_archive_lines(filter_by_ids(archives))
    try:
        file_path = archives.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        pruning_filter = F.col("archive_id").between(
            *archive_ids.selectExpr("min(archive_id)", "max(archive_id)").first()
        )
    else:
        # Safe to collect: the result is no larger than the scan's own file index.
        matching_files = filter_by_ids(
            archives.select("archive_id", file_path.alias("file"))
        )
        pruning_filter = file_path.isin(
            matching_files.agg(F.collect_set("file")).first()[0]
        )
    pruned = archives.where(pruning_filter)
    return (
        read_archive_lines(filter_by_ids(pruned))
        if is_broadcastable(archive_ids)
        else filter_by_ids(read_archive_lines(pruned))
    )


def compute_archive_digests(archives: DataFrame) -> DataFrame:
    """Replace each archive's content or path with its ``size_bytes``, SHA-256 ``digest`` and ``readable`` flag."""
    digest_schema = pa.schema(
        {"size_bytes": pa.int64(), "digest": pa.binary(), "readable": pa.bool_()}
    )

    def add_digest_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            output_batch = _drop_content_and_path(batch)
            for field, values in zip(
                digest_schema, zip(*map(_inspect_archive, _open_archive_files(batch)))
            ):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch

    passthrough_schema = archives.drop("content", "path").schema
    return _repartition_archives(archives).mapInArrow(
        add_digest_columns,
        StructType([*passthrough_schema, *from_arrow_schema(digest_schema)]),
    )


def read_archive_lines(
    archives: DataFrame,
    tables: Collection[str] = tuple(SILVER_TABLES),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per non-empty line in the source archives of ``tables`` (silver tables or code lists).

    Each row has ``archive_id``, ``landed_at``, ``target``, ``line_no`` (1-based, continuous across ZIP
    members), ``line`` and an ``outcome`` of ``good`` or ``rejected``. A truncated or corrupt archive
    produces a single row with a null line and the outcome ``unreadable``.
    """
    source_column = "path" if "path" in archives.columns else "content"
    selected_archives = archives.where(
        " OR ".join(_TARGET_PREDICATES[table] for table in tables)
    ).select(
        "archive_id", "landed_at", target_table(tables).alias("target"), source_column
    )
    schema = StructType(
        [*selected_archives.drop("content", "path").schema, *_BLOCK_SCHEMA]
    )
    decompressed = _repartition_archives(selected_archives).mapInArrow(
        lambda batches: _decompress_batches(batches, block_bytes), schema
    )
    blocks = decompressed.repartition("archive_id", "lines_before")
    outcome = F.when(~F.col("readable"), "unreadable")
    for table in tables:
        is_well_formed = matches(
            "line",
            f"{_QUOTED_FIELD_PATTERN}(?:;{_QUOTED_FIELD_PATTERN}){{{len(_TARGET_COLUMNS[table]) - 1}}}",
        )
        outcome = outcome.when((F.col("target") == table) & is_well_formed, "good")
    return blocks.select(
        "*", F.posexplode_outer(F.split("block", "\n")).alias("offset", "line")
    ).select(
        "archive_id",
        "landed_at",
        "target",
        (F.col("lines_before") + F.col("offset") + 1).alias("line_no"),
        "line",
        outcome.otherwise("rejected").alias("outcome"),
    )


def parse_records(lines: DataFrame, table: str, *extra_tables: str) -> DataFrame:
    """Parse the valid lines for ``table`` into its columns, converting empty fields to null.

    Any ``extra_tables`` must have the same columns. If they are given, the result also includes ``target``.
    """
    field_exprs = (
        f"""nullif(replace(fields[{index}], '""', '"'), '') AS {name}"""
        for index, name in enumerate(_TARGET_COLUMNS[table])
    )
    return (
        lines.where(
            F.col("target").isin(table, *extra_tables) & (F.col("outcome") == "good")
        )
        .withColumn(
            "fields", F.regexp_extract_all("line", F.lit(_QUOTED_FIELD_PATTERN), 1)
        )
        .selectExpr(
            "archive_id",
            "landed_at",
            "line_no",
            *(["target"] if extra_tables else []),
            *field_exprs,
        )
    )


def get_rejected_records(lines: DataFrame) -> DataFrame:
    """Return the rejected lines and unreadable archives as quarantine records."""
    return lines.where("outcome <> 'good'").select(
        "archive_id", "target", "outcome", "line_no", "line"
    )


def _repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition archives referenced by path, since their row size doesn't reflect the processing cost."""
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        archives.repartition(num_partitions, "archive_id")
        if "path" in archives.columns
        else archives
    )


def _open_archive_files(archives: pa.RecordBatch) -> Iterator[BinaryIO]:
    if "path" not in archives.column_names:
        yield from (
            io.BytesIO(content.as_py() or b"") for content in archives["content"]
        )
        return
    for filesystem, path in map(open_filesystem, archives["path"].to_pylist()):
        with filesystem.open_input_file(path) as file:
            yield file


def _drop_content_and_path(archives: pa.RecordBatch) -> pa.RecordBatch:
    return archives.select(
        [name for name in archives.column_names if name not in ("content", "path")]
    )


def _inspect_archive(file: BinaryIO) -> tuple[int, bytes, bool]:
    digest = hashlib.sha256()
    while block := file.read(BLOCK_BYTES):
        digest.update(block)
    return file.tell(), digest.digest(), _open_verified_zip(file) is not None


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decompress each archive into blocks of lines, buffering about one block in memory at a time."""
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_index, file in enumerate(_open_archive_files(batch)):
            for readable, lines_before, block in _read_line_blocks(file, block_bytes):
                buffer.append((row_index, readable, lines_before, block))
                buffered_bytes += len(block or "")
                if buffered_bytes >= block_bytes:
                    yield _build_block_batch(batch, buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _build_block_batch(batch, buffer)


def _build_block_batch(archives: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    row_indices, readable, lines_before, texts = zip(*blocks)
    return (
        _drop_content_and_path(archives)
        .take(pa.array(row_indices))
        .append_column("readable", pa.array(readable, pa.bool_()))
        .append_column("lines_before", pa.array(lines_before, pa.int64()))
        .append_column("block", pa.array(texts, pa.string()))
    )


def _read_line_blocks(
    file: BinaryIO, block_bytes: int
) -> Iterator[tuple[bool, int, str | None]]:
    archive = _open_verified_zip(file)
    if archive is None:
        yield False, 0, None
        return
    lines_before = 0
    for member in archive.infolist():
        with archive.open(member) as stream:
            while block := stream.read(block_bytes):
                complete_lines = (block + stream.readline()).replace(b"\r\n", b"\n")
                if lines := list(filter(None, complete_lines.split(b"\n"))):
                    yield True, lines_before, b"\n".join(lines).decode(ENCODING)
                    lines_before += len(lines)


def _open_verified_zip(file: BinaryIO) -> zipfile.ZipFile | None:
    """Open a ZIP, or return None if it is unreadable. Checksums are verified first so corrupt archives emit no lines."""
    try:
        archive = zipfile.ZipFile(file)
        for member in archive.infolist():
            with archive.open(member) as stream:
                while stream.read(BLOCK_BYTES):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS:
        # A storage outage raises the same errors as corruption. Re-read the raw bytes so an outage fails the task.
        file.seek(0)
        while file.read(BLOCK_BYTES):
            pass
        return None
    return archive
