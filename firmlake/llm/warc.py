"""Write pages as WARC 1.1 archives, and read individual records back by byte range.

Each record is a separate gzip member, so it can be read without the rest of its file. Each task attempt writes
uniquely named files, and only the captures table determines which are valid; at worst, a lost executor leaves an
orphaned file.
"""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import store
from firmlake.llm.rows import map_rows
from firmlake.operators.joins import skew_join
from firmlake.tasks import open_filesystem, register_pickle_by_value

register_pickle_by_value(__name__)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3


class Record(NamedTuple):
    """A WARC record: its header ``fields`` by name, and the ``payload`` that follows its HTTP header."""

    fields: dict[str, str]
    payload: bytes

    def number(self, field: str) -> int | None:
        """Return a header field as an integer, or None if it is missing."""
        return int(self.fields[field]) if field in self.fields else None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``folder/records``, and return the captures.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest
    ``page_id`` gets a response record and the rest get revisit records that refer to it. A capture has the ``url``
    and the locations (file, offset, length) of its ``record`` and of the ``original`` that holds its payload.

    Null HTML becomes an empty payload. A null URL or id is omitted from the header, and null ids sort last. Rows that
    share the lowest id are all responses; duplicate rows each get a record. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    by_digest = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = store(
        by_digest.agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("copies")
        ).where("copies > 1")
    )
    to_write = skew_join(hashed, duplicates, "digest", "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "digest",
        "if(page_id <=> first_id, NULL, first_id) AS refers_to",
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            filename = f"records/{uuid.uuid4().hex}.warc.gz"
            offset = 0
            with create_file(folder, filename) as file:
                for page_id, url, body, digest, refers_to in chain([first_row], rows):
                    member = gzip.compress(
                        _serialize_record(page_id, url, body, digest, refers_to, date),
                        _GZIP_LEVEL,
                        mtime=0,
                    )
                    file.write(member)
                    yield url, digest, refers_to is not None, (
                        filename,
                        offset,
                        len(member),
                    )
                    if (offset := offset + len(member)) >= file_bytes:
                        break

    schema = "url string, digest string, revisit boolean, record struct<file string, offset long, length long>"
    captures = store(map_rows(to_write, schema, write_partition))
    revisited = skew_join(
        captures.where("NOT revisit"), duplicates, "digest", "left_semi"
    )
    originals = revisited.groupBy("digest").agg(F.min("record").alias("original"))
    return skew_join(captures, originals, "digest", "left").selectExpr(
        "url", "record", "if(revisit, original, record) AS original"
    )


def create_file(folder: str, filename: str) -> pa.NativeFile:
    """Open a new file under ``folder`` for writing, creating parent directories as needed."""
    filesystem, path = open_filesystem(f"{folder}/{filename}")
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


class RangeReader:
    """Read and decompress byte ranges of files under a folder, caching the most recent file handle and range."""

    def __init__(self, folder: str):
        self._filesystem, self._root = open_filesystem(folder)
        self._name = self._file = self._place = self._inflated = None

    def __enter__(self) -> "RangeReader":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._file:
            self._file.close()

    def inflate(self, filename: str, offset: int, length: int) -> bytes:
        """Return the decompressed gzip member at the given byte range."""
        if filename != self._name:
            self.__exit__()
            self._name, self._file = filename, self._filesystem.open_input_file(
                f"{self._root}/{filename}"
            )
        if (filename, offset) != self._place:
            self._place, self._inflated = (filename, offset), gzip.decompress(
                self._file.read_at(length, offset)
            )
        return self._inflated


def parse_record(data: bytes) -> Record:
    """Parse a single decompressed WARC record."""
    header, _, content = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(content) != int(
        fields["Content-Length"]
    ) + len(_BLANK_LINE):
        raise ValueError("The range doesn't hold exactly one WARC record.")
    return Record(fields, content[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2])


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    is_revisit = refers_to is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"
