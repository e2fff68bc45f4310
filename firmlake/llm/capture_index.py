"""A two-level index that maps URLs to records in WARC archives.

Captures are sorted by a reversed-host key, which keeps a site's pages adjacent, and range-partitioned into shards.
Each shard is one file of gzipped JSON Lines blocks, followed by a sparse block index (``directory``) holding the last
key of each block. A lookup binary-searches the block index, decompresses and binary-searches one block, and then reads
only the record's byte range.
"""

import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import let, store
from firmlake.llm.rows import map_rows
from firmlake.llm.warc import RangeReader, create_file, parse_record
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTE_RANGE_SCHEMA = "struct<file string, offset long, length long>"
_SHARD_SCHEMA = f"first_key string, last_key string, directory {_BYTE_RANGE_SCHEMA}"

# Files are split into ranges of this size. Records in the same range are read by one task, in offset order.
_READ_RANGE_BYTES = 4 << 20


def url_key(url: Column) -> Column:
    """``https://www.Example.com:443/A?y=1&x=2#top`` has the key ``com,example)/a?x=2&y=1``; null has an empty one."""
    stripped_url = F.regexp_replace(
        F.lower(F.trim(url)), r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?|#.*", ""
    )
    url_pattern = (
        r"(?s)^(?:www\d*\.)?([^/?]*?)(?::80|:443|(:\d+))?(/[^?]*)?(?:\?(.*))?\z"
    )

    def build_key(address: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(address, url_pattern, group) for group in (1, 2, 3, 4)
        )
        sorted_query = F.concat(
            F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")
        )
        return F.concat(
            F.array_join(F.reverse(F.split(host, r"\.")), ","),
            port,
            F.lit(")"),
            F.when(path == "", "/").otherwise(path),
            F.when(query == "", "").otherwise(sorted_query),
        )

    return F.coalesce(let(stripped_url, build_key), F.lit(""))


def write_index(captures: DataFrame, folder: str, block_captures: int = 1000) -> None:
    """Index the captures from ``write_archives`` into ``folder/index``, which must not already contain an index.

    Writes one shard per sorted partition. The shard table is committed last, so an interrupted job leaves no index.
    Ties are broken by record location, so even a hot URL with many captures is spread across shards. Empty input
    produces an empty index.
    """
    keyed_df = store(
        captures.select(url_key(F.col("url")).alias("key"), "record", "original")
    )

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        if not (block := list(islice(rows, block_captures))):
            return
        shard_path = f"index/{uuid.uuid4().hex}.cdx.gz"
        first_key = block[0][0]
        block_index = []
        offset = 0
        with create_file(folder, shard_path) as file:
            while block:
                length = file.write(
                    _compress_json_lines(
                        [key, [*record.values()], [*original.values()]]
                        for key, record, original in block
                    )
                )
                block_index.append([block[-1][0], offset, length])
                offset, block = offset + length, list(islice(rows, block_captures))
            length = file.write(_compress_json_lines(block_index))
        yield first_key, block_index[-1][0], (shard_path, offset, length)

    map_rows(
        keyed_df.orderBy("key", "record"), _SHARD_SCHEMA, write_shard
    ).write.parquet(f"{folder}/index/shards")


def lookup_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Return the ``key``, ``record`` and ``original`` of every capture with the same key as a ``url`` in ``urls``.

    Lookup keys are deduplicated, so each capture is returned once. Unknown URLs return no rows, and a null URL matches
    captures without a URL. Other columns are ignored.
    """
    # Safe to collect: one row per sorted partition, regardless of the number of captures.
    shards = sorted(
        urls.sparkSession.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/index/shards")
        .collect()
    )
    shards_bc = urls.sparkSession.sparkContext.broadcast(
        [(first, last, tuple(loc)) for first, last, loc in shards]
    )

    def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key,) in rows:
            first = bisect_left(shards_bc.value, key, key=itemgetter(1))
            yield from (
                (shard, key)
                for shard in range(
                    first, bisect_right(shards_bc.value, key, key=itemgetter(0))
                )
            )

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        with RangeReader(folder) as reader:
            for shard, shard_rows in groupby(rows, itemgetter(0)):
                yield from search_shard(
                    reader, shards_bc.value[shard][2], map(itemgetter(1), shard_rows)
                )

    keys_df = urls.select(url_key(F.col("url")).alias("key")).distinct()
    routed_df = store(
        map_rows(keys_df, "shard int, key string", route_to_shards)
    ).orderBy("shard", "key")
    return map_rows(
        routed_df,
        f"key string, record {_BYTE_RANGE_SCHEMA}, original {_BYTE_RANGE_SCHEMA}",
        search_partition,
    )


def search_shard(
    reader: RangeReader, index_range: tuple, keys: Iterator[str]
) -> Iterator[tuple]:
    """Yield one shard's captures matching ``keys``. If the keys are sorted, each block is decompressed at most once."""
    block_index = _parse_json_lines(reader.inflate(*index_range))

    @lru_cache(1)
    def read_block(block_id: int) -> list[list]:
        return _parse_json_lines(
            reader.inflate(index_range[0], *block_index[block_id][1:])
        )

    for key in keys:
        for block_id in range(
            bisect_left(block_index, key, key=itemgetter(0)), len(block_index)
        ):
            entries = read_block(block_id)
            start, end = bisect_left(entries, key, key=itemgetter(0)), bisect_right(
                entries, key, key=itemgetter(0)
            )
            yield from (
                (key, tuple(record), tuple(original))
                for _, record, original in entries[start:end]
            )
            if end < len(entries):
                break


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's ``page_id``, ``url``, ``record_type``, ``refers_to`` and full ``payload``."""

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        with RangeReader(folder) as record_reader, RangeReader(
            folder
        ) as original_reader:
            for record_range, original_range in rows:
                record = parse_record(record_reader.inflate(*record_range.values()))
                original = (
                    record
                    if record_range == original_range
                    else parse_record(original_reader.inflate(*original_range.values()))
                )
                record_type, url = record.fields["WARC-Type"], record.fields.get(
                    "WARC-Target-URI"
                )
                yield record.number("Page-ID"), url, record_type, record.number(
                    "Refers-To-Page-ID"
                ), original.payload

    # Set the partition count explicitly: AQE would size partitions by these rows, not by the data they point to.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = captures.select("record", "original").repartition(
        num_partitions, "record.file", F.expr(f"record.offset DIV {_READ_RANGE_BYTES}")
    )
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload binary"
    )
    return map_rows(
        partitioned_df.sortWithinPartitions("record"), schema, read_partition
    )


def _compress_json_lines(lines: Iterator[list]) -> bytes:
    return gzip.compress(
        "".join(f"{json.dumps(line)}\n" for line in lines).encode(), 6, mtime=0
    )


def _parse_json_lines(block: bytes) -> list[list]:
    return json.loads(b"[" + b",".join(block.splitlines()) + b"]")
