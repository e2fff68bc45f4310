"""Fetch the publication page, and download files on the executors."""

import shutil
import uuid
from collections.abc import Iterator
from contextlib import suppress
from http.client import HTTPException
from urllib.parse import urljoin, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from firmlake.tasks import open_filesystem, register_pickle_by_value, add_arrow_columns

register_pickle_by_value(__name__)

TIMEOUT_SECONDS = 120
_CHUNK_BYTES = 1 << 20


def fetch_page(url: str) -> str:
    """Fetch a web page and return its decoded body."""
    with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
        return response.read().decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )


def download(
    files_df: DataFrame, page_url: str, output_dir: str, connections: int
) -> DataFrame:
    """Download each ``href`` to ``target`` under ``output_dir``, adding ``size_bytes`` and ``error`` columns.

    Downloads run every time the result is evaluated, so materialize it once. Each file is streamed to a
    temporary path and renamed on completion, so task retries are safe and a failed download leaves
    any existing file intact.
    """

    def try_download(href: str, target: str) -> tuple[int | None, str | None]:
        try:
            return (
                _download_file(
                    _resolve_safe_url(page_url, href), f"{output_dir}/{target}"
                ),
                None,
            )
        except (OSError, HTTPException, ValueError) as error:
            return None, f"{type(error).__name__}: {error}"

    def download_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            *map(try_download, batch["href"].to_pylist(), batch["target"].to_pylist())
        )

    return add_arrow_columns(
        files_df.repartition(connections),
        "size_bytes long, error string",
        download_batch,
    )


def _resolve_safe_url(page_url: str, href: str) -> str:
    """Resolve a link and validate its scheme, so a remote page can't make executors read local files."""
    url = urljoin(page_url, href.strip())
    if urlsplit(url).scheme not in ("http", "https", urlsplit(page_url).scheme):
        raise ValueError(f"refusing to follow {url}")
    return url


def _download_file(url: str, destination: str) -> int:
    filesystem, path = open_filesystem(destination)
    temp_path = f"{path}.{uuid.uuid4().hex}.part"
    try:
        with urlopen(
            url, timeout=TIMEOUT_SECONDS
        ) as response, filesystem.open_output_stream(temp_path) as file:
            shutil.copyfileobj(response, file, _CHUNK_BYTES)
            size_bytes = file.tell()
            content_length = response.headers["Content-Length"]
        if content_length is not None and size_bytes != int(content_length):
            raise OSError(f"received {size_bytes} of {content_length} bytes")
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    return size_bytes
