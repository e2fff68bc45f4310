import random
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
from pyspark.sql import functions as F

from firmlake.llm.queries import repeated_passages
from firmlake.llm.substring_dedup import (
    GEAR,
    GEAR_SHIFT,
    chunk_bounds,
    dedup_substrings,
    gear_hashes,
    word_windows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    make_documents_df,
    generate_prose,
)


def split_into_chunks(data):
    return [data[start:end] for start, end in pairwise(chunk_bounds(data))]


def sequential_substring_dedup(texts):
    seen_chunks, first_end_by_window = set(), {}
    for doc_index, text in enumerate(texts):
        data, run_start = (text or "").encode(), 0
        keep_mask = np.ones(len(data), bool)
        for start, end in pairwise(chunk_bounds(data)):
            if data[start:end] not in seen_chunks:
                run_start = end
            elif end - run_start >= 128:
                keep_mask[run_start:end] = False
            seen_chunks.add(data[start:end])
        for start, end in zip(*word_windows(data)):
            if first_end_by_window.setdefault(data[start:end], (doc_index, end)) <= (
                doc_index,
                start,
            ):
                keep_mask[start:end] = False
        yield text and np.frombuffer(data, np.uint8)[keep_mask].tobytes().decode()


def test_gear_hashes_match_sequential_rolling_hash():
    data = generate_prose(1, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR[byte])) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    data = generate_prose(1, 2000).encode()
    before = split_into_chunks(data)
    after = split_into_chunks(b"new start " + data[:5000] + b"inserted" + data[5000:])
    assert len(before) > 250 and len(set(before) - set(after)) <= 5


def test_chunks_respect_max_size_and_utf8_boundaries():
    data = (
        "🙂" * 1000 + "a" * 1000 + "".join(map(chr, range(0x4E00, 0x5200)))
    ).encode()
    assert "".join(chunk.decode() for chunk in split_into_chunks(data)) == data.decode()
    assert max(map(len, split_into_chunks(data))) < 260


def test_sample_data_matches_sequential_dedup(spark, sample_lake, sample_texts):
    cleaned = [
        row.text
        for row in repeated_passages(spark, sample_lake).orderBy("doc_id").collect()
    ]
    assert cleaned == list(sequential_substring_dedup(sample_texts.values()))


def test_removes_injected_duplicates_and_keeps_short_boilerplate(spark, cluster_like):
    texts_with_duplicates = [
        f"{generate_prose(n, 20 + n)} {generate_prose(1000 + n % 100, 51)} {generate_prose(500 + n, 30)}"
        for n in range(200)
    ]
    clean_texts = [
        f"All rights reserved by the owners of this made-up page.\n{generate_prose(2000 + n, 300)}"
        for n in range(50)
    ]
    rows = (
        dedup_substrings(make_documents_df(spark, texts_with_duplicates + clean_texts))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.repeated_bytes and not row.removed_bytes for row in rows[:100])
    assert all(
        128 <= row.removed_bytes == len(text) - len(row.text)
        for row, text in zip(rows[100:], texts_with_duplicates[100:])
    )
    assert [(row.text, row.repeated_bytes) for row in rows[200:]] == [
        (text, 0) for text in clean_texts
    ]


def test_detects_all_duplicate_passages_of_short_words(spark):
    # Synthetic data: short random words, as found in tables and lists.
    rng = random.Random(0)
    length_ranges = [(1, 1), (2, 2), (2, 3), (3, 3), (3, 5)] * 60
    letters = ascii_lowercase + "é汉"
    passages = [
        " ".join(
            "".join(rng.choices(letters, k=rng.randint(*bounds))) for _ in range(51)
        )
        for bounds in length_ranges
    ]
    texts = [
        f"{generate_prose(n, 20)} {passage} {generate_prose(1000 + n, 20)}"
        for n, passage in enumerate(passages * 2)
    ]
    rows = dedup_substrings(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    for passage, original, duplicate in zip(passages, rows, rows[300:]):
        assert original.repeated_bytes >= 99 and not original.removed_bytes
        assert duplicate.removed_bytes >= 99 and passage not in duplicate.text
        assert duplicate.text.startswith(generate_prose(duplicate.doc_id, 15))


def test_handles_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000),
        "é " + generate_prose(1, 100_000) + generate_prose(2, 99) * 3,
    ]
    cleaned = [
        row.text
        for row in dedup_substrings(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert cleaned == list(sequential_substring_dedup(texts))


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_prose(1, 100)
    docs = make_documents_df(spark, [text] * 4, [None, 4, 4, 5])
    result = dedup_substrings(
        docs.withColumns(
            {name: F.lit("own") for name in ("removed", "data", "removed_bytes")}
        )
    )
    assert row_counts(result, "doc_id", "text", "removed_bytes", "removed") == {
        (None, "", len(text), "own"): 1,
        (4, text, 0, "own"): 2,
        (5, "", len(text), "own"): 1,
    }


def test_empty_input(spark):
    assert dedup_substrings(make_documents_df(spark, [])).collect() == []
