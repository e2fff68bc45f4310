import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from firmlake.llm.token_counts import MergeTable, count_tokens
from firmlake.llm.vocabulary import tokenizer_path
from firmlake.llm.words import MemoizedStringFunction
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    make_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_sample_data_counts_match_reference_tokenizer(
    spark, sample_lake, sample_texts, library_count
):
    counts = {
        doc_id: (len(text.encode()), library_count(text))
        for doc_id, text in sample_texts.items()
    }
    expected = Counter(
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    )
    assert row_counts(token_counts(spark, sample_lake)) == expected


def test_handles_edge_case_long_and_random_texts(spark, library_count):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x3100)), *" \n'aes" * 800]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000),
        *("".join(rng.choices(alphabet, k=200)) for _ in range(200)),
        "one",
        "one",
    ]
    ids = [*range(len(texts) - 2), None, None]
    docs = make_documents_df(spark, texts, ids).withColumn("n_tokens", F.lit("own"))
    counts_df = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    assert row_counts(counts_df, "doc_id", "n_tokens") == Counter(
        zip(ids, map(library_count, texts))
    )


def test_bpe_merges_lowest_rank_pair_left_to_right_per_sequence():
    merge_table = MergeTable(
        {"a": 0, "b": 1, "aa": 2, "ab": 3, "aaab": 4},
        [["a", "a"], ["a", "b"], ["aa", "ab"]],
    )
    words = ["a", "aaa", "aaab", "b", "aab", "ba", "abab", "aaaaa"]
    symbols = np.array(["ab".index(letter) for letter in "".join(words)], np.int32)
    assert merge_table.surviving(
        symbols, np.array([len(word) for word in words])
    ).tolist() == [1, 2, 1, 1, 2, 2, 2, 3]


def test_full_cache_resets_without_changing_results():
    cache_misses = []
    cached_length = MemoizedStringFunction(
        lambda strings: cache_misses.extend(strings.to_pylist())
        or pa.compute.utf8_length(strings),
        capacity=2,
    )
    for batch in (["a", "bb", "a"], ["bb", "ccc"], ["a"]):
        assert cached_length(pa.array(batch)).to_pylist() == [
            len(word) for word in batch
        ]
    assert cache_misses == ["a", "bb", "ccc", "a"]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input(spark, texts):
    counts_df = count_tokens(
        make_documents_df(spark, texts), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert [row.n_tokens for row in counts_df.collect()] == [0] * len(texts)


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="drops white space"):
        count_tokens(make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER))
