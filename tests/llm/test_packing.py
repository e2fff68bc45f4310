import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.llm.packing import assemble_sequences, pack_first_fit, pack_documents
from firmlake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from firmlake.llm.token_ids import Encoder
from firmlake.llm.vocabulary import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    make_documents_df,
    generate_prose,
)


def tokenize_reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def sequence_lengths(chunks_df, capacity):
    lengths = defaultdict(int)
    for chunk in chunks_df.orderBy("offset").collect():
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_sample_data_packs_losslessly_with_high_utilization(
    spark, sample_lake, sample_texts
):
    chunks_df = packed_pieces(spark, sample_lake)
    expected = Counter(
        (*chunk[:3], zlib.crc32(chunk[3]))
        for chunk in tokenize_reference_chunks(sample_texts.items(), 2048)
    )
    assert (
        row_counts(chunks_df, "doc_id", "start", "doc_tokens", "ids_crc32") == expected
    )
    assert np.mean(sequence_lengths(chunks_df, 2048)) > 0.99 * 2048


def test_packs_edge_case_long_and_duplicate_rows_across_groups(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50_000), *[generate_prose(2, 30)] * 50]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, *[99] * 50]
    docs = make_documents_df(spark, texts, ids).withColumns(
        {name: F.lit("own") for name in ("lot", "group", "start")}
    )
    chunks_df = pack_documents(
        docs,
        tokenizer_path(PACKING_TOKENIZER),
        end_id=1,
        capacity=128,
        group_bytes=50_000,
    )
    assert row_counts(chunks_df, "doc_id", "start", "doc_tokens", "ids") == Counter(
        tokenize_reference_chunks(zip(ids, texts), 128)
    )
    sequence_lengths(chunks_df, 128)


def test_duplicate_rows_do_not_skew_groups(spark):
    docs = make_documents_df(spark, ["x" * 68] * 1000, [7] * 1000)
    chunks_df = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), end_id=1, group_bytes=10_001
    )
    group_sizes = row_counts(chunks_df.selectExpr("sequence_id % 10 AS group"))
    assert len(group_sizes) == 10 and max(group_sizes.values()) < 150


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_cached_segment_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    parts = [
        *map(chr, range(0x3100)),
        *[*" \n\t \u0085  　'as1.é", "<|endoftext|>"] * 2000,
    ]
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1000)]
        ids, offsets = encoder(pa.array(["skipped", *texts])[1:])
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_first_fit_matches_linear_scan():
    lengths = sorted(random.Random(0).choices(range(1, 101), k=700), reverse=True)
    bin_loads = [0] * len(lengths)
    bins = []
    offsets = []
    for length in lengths:
        bins.append(next(i for i, load in enumerate(bin_loads) if load + length <= 100))
        offsets.append(bin_loads[bins[-1]])
        bin_loads[bins[-1]] += length
    assert pack_first_fit(lengths, 100) == (bins, offsets)


@pytest.mark.parametrize(
    ("text", "ids"),
    [("a b c", [64, 275, 269, 1]), ("a b", [64, 275, 1, 9, 9, 9, 9, 9])],
)
def test_pads_sequences_unless_length_is_power_of_two(spark, text, ids):
    chunks_df = pack_documents(
        make_documents_df(spark, [text]),
        tokenizer_path(PACKING_TOKENIZER),
        end_id=1,
        capacity=8,
    )
    assert (
        np.frombuffer(
            assemble_sequences(chunks_df, pad_id=9, capacity=8).first().ids, "<u4"
        ).tolist()
        == ids
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input(spark, texts):
    chunks_df = pack_documents(
        make_documents_df(spark, texts), tokenizer_path(PACKING_TOKENIZER), end_id=1
    )
    assert [chunk.length for chunk in chunks_df.collect()] == [1] * len(texts)
