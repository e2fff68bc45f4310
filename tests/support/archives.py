"""Build ZIP archives and parse them with a naive reference implementation."""

import io
import zipfile
import zlib
from datetime import datetime
from typing import NamedTuple

TABLE_BY_FOLDER = {
    "Empresas": "empresas",
    "Estabelecimento": "estabelecimentos",
    "Socios": "socios",
}
FIELD_COUNTS = {"empresas": 5, "estabelecimentos": 24, "socios": 7, "simples": 7}


class Record(NamedTuple):
    """A valid parsed line. Records sort in ingestion order."""

    landed_at: datetime
    archive_id: int
    line_no: int
    fields: tuple


def format_record_line(*fields: str | None) -> str:
    """Serialize fields in the publisher's format: quoted and semicolon-delimited."""
    return ";".join('"' + (field or "").replace('"', '""') + '"' for field in fields)


def make_zip(*members: str, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from the given texts, with member names that sort in reverse storage order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, text in enumerate(members):
            archive.writestr(f"{len(members) - index}.csv", text.encode("iso-8859-1"))
    return buffer.getvalue()


def get_target_table(archive: dict) -> str | None:
    """Return the target silver table for an archive row, if any."""
    if (archive["folder"], archive["file_name"]) == (
        "Dimensoes",
        "DIM_REG_SIMPLES_NACIONAL.zip",
    ):
        return "simples"
    return TABLE_BY_FOLDER.get(archive["folder"])


def parse_valid_records(archives: list[dict], table: str) -> list[Record]:
    """Return a table's valid records from the archives, oldest first."""
    return sorted(
        Record(archive["landed_at"], archive["archive_id"], line_no, tuple(fields))
        for archive in archives
        if get_target_table(archive) == table
        for line_no, fields in enumerate(read_archive(archive) or [], start=1)
        if fields
    )


def read_archive(archive: dict, width: int | None = None) -> list[list | None] | None:
    """Parse each non-empty line into fields (None if malformed). Return None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive["content"] or b"")) as zip_file:
            texts = [
                zip_file.read(member).decode("iso-8859-1")
                for member in zip_file.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None
    lines = [
        line
        for text in texts
        for line in text.replace("\r\n", "\n").split("\n")
        if line
    ]
    return [
        _parse_fields(line, width or FIELD_COUNTS[get_target_table(archive)])
        for line in lines
    ]


def _parse_fields(line: str, field_count: int) -> list | None:
    """Split on unquoted semicolons. Return None unless the field count matches and the line round-trips."""
    raw_fields = [""]
    for character in line:
        if character == ";" and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = [raw_field[1:-1].replace('""', '"') or None for raw_field in raw_fields]
    return (
        fields
        if len(fields) == field_count and format_record_line(*fields) == line
        else None
    )
