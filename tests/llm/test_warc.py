"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import gzip
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmlake.llm.capture_index import (
    lookup_captures,
    read_captures,
    search_shard,
    url_key,
    write_index,
)
from firmlake.llm.queries import archived_pages
from firmlake.llm.warc import RangeReader, parse_record, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, row_counts, generate_prose, table

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref


def test_sample_data_round_trips_through_index(spark, sample_lake):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{sample_lake}/pages.parquet").to_pylist()
    ]
    assert row_counts(archived_pages(spark, sample_lake).drop("url")) == Counter(
        expected_records(pages)
    )


def test_handles_revisits_edge_cases_and_column_collisions(
    spark, cluster_like, tmp_path
):
    warc_like_body = "WARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        warc_like_body,
        generate_prose(1, 300_000),
    ]
    urls = [
        None,
        "",
        "http://a.example/x\r\nWARC-Type: revisit",
        "no url\n",
        "http://ü.example/🙂",
        "http://a.example/",
    ]
    pages = [(90 - i, urls[i % len(urls)], body) for i, body in enumerate(bodies * 3)]
    pages += [
        pages[-2],
        pages[12],
        (None, None, warc_like_body),
        (None, urls[2], "y" * 100),
        (None, urls[2], "y" * 100),
    ]
    pages_df = table(spark, pages, PAGE_SCHEMA).withColumns(
        {name: F.lit("own") for name in ("digest", "key", "payload")}
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert row_counts(archived_pages(spark, str(tmp_path)).drop("url")) == Counter(
        expected_records(pages)
    )


def test_writes_standard_warc_files_with_rollover(spark, tmp_path):
    pages_df = table(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", generate_prose(1, 40))
            for page_id in (1, 2)
        ],
        PAGE_SCHEMA,
        1,
    )
    write_archives(pages_df, str(tmp_path), file_bytes=1)
    records = [
        parse_record(gzip.decompress(file.read_bytes()))
        for file in tmp_path.glob("records/*.warc.gz")
    ]
    response, revisit = sorted(records, key=lambda record: record.number("Page-ID"))
    assert (response.fields["WARC-Type"], response.payload) == (
        "response",
        generate_prose(1, 40).encode(),
    )
    assert (revisit.fields["WARC-Type"], revisit.payload) == ("revisit", b"")
    assert revisit.fields["WARC-Refers-To"] == response.fields["WARC-Record-ID"]


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="one WARC record"):
        parse_record(b"WARC/1.1\r\nContent-Length: 50\r\n\r\ncut")


def test_url_key_reverses_host(spark):
    expected_keys = {
        "https://www.Example.com:443/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "example.net?q": "net,example)/?q",
        None: "",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_lookup_reads_one_block_and_hot_url_spans_shards(spark, cluster_like, tmp_path):
    archive_dir = str(tmp_path)
    hot_url = "http://m.example/"
    pages = [
        (
            page_id,
            hot_url if page_id % 2 else f"http://z.example/{page_id:04}",
            str(page_id),
        )
        for page_id in range(2000)
    ]
    write_index(
        write_archives(table(spark, pages, PAGE_SCHEMA), archive_dir),
        archive_dir,
        block_captures=10,
    )
    urls_df = table(
        spark,
        [
            (hot_url,),
            (hot_url,),
            ("https://www.z.example/1000",),
            ("http://none.example/",),
        ],
        "url string",
    )
    captures_df = read_captures(lookup_captures(urls_df, archive_dir), archive_dir)
    assert row_counts(captures_df, "page_id", "payload") == Counter(
        (page_id, str(page_id).encode()) for page_id in [*range(1, 2000, 2), 1000]
    )

    class CountingReader(RangeReader):
        reads = 0

        def inflate(self, *args):
            self.reads += 1
            return super().inflate(*args)

    shards = sorted(spark.read.parquet(f"{archive_dir}/index/shards").collect())
    assert sum(shard.first_key == "example,m)/" for shard in shards) >= 2
    with CountingReader(archive_dir) as reader:
        assert (
            len(list(search_shard(reader, shards[-1].directory, [shards[-1].last_key])))
            == 1
        )
        assert reader.reads == 2


def test_empty_input(spark, tmp_path):
    pages_df = table(spark, [], PAGE_SCHEMA)
    write_index(write_archives(pages_df, str(tmp_path)), str(tmp_path))
    urls_df = table(spark, [("http://a.example/",)], "url string")
    assert (
        read_captures(lookup_captures(urls_df, str(tmp_path)), str(tmp_path)).collect()
        == []
    )
