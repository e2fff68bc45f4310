import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_minhash_sketch,
)
from firmlake.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    make_documents_df,
    replace_random_words,
    brute_force_cluster_roots,
    generate_prose,
    table,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    }


def brute_force_near_dedup(ids, texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    rows = zip(ids, shingle_sets, brute_force_cluster_roots(shingle_sets))
    return Counter(
        (doc_id, len(doc_shingles), ids[root], doc_id == ids[root])
        for doc_id, doc_shingles, root in rows
    )


def test_sample_data_groups_match_brute_force(spark, sample_lake, sample_texts):
    assert row_counts(near_duplicates(spark, sample_lake)) == brute_force_near_dedup(
        [*sample_texts], sample_texts.values(), 2
    )


def test_handles_edge_cases_chains_large_clusters_and_exact_threshold(
    spark, cluster_like
):
    long_text = generate_prose(1, 100_000)
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 100, 10)]
    large_cluster = [
        replace_random_words(generate_prose(2, 150), 1 + seed % 5, seed)
        for seed in range(80)
    ]
    at_threshold = ["a b c d e f g h", "A b\tC d e f g h i", "a b c d e f g"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 500, 0),
        *chain,
        *large_cluster,
        *at_threshold,
        "É",
        "é",
    ]
    texts, ids = [*texts, "é", "one", "nameless"], [
        *range(len(texts)),
        len(texts) - 1,
        None,
        None,
    ]
    assert row_counts(
        find_near_duplicate_groups(make_documents_df(spark, texts, ids))
    ) == brute_force_near_dedup(ids, texts, 5)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(spark, bits):
    config = MinHashConfig(shingle_words=2, bits=bits)
    pairs = [
        (
            generate_prose(seed, 200),
            replace_random_words(generate_prose(seed, 200), seed, seed),
        )
        for seed in range(200)
    ]
    sketches_df = table(spark, pairs, "a string, b string", 1).select(
        *(compute_minhash_sketch(column, config).alias(column) for column in "ab")
    )
    estimates = np.array(
        sketches_df.select(config.estimate("a.signature", "b.signature")).collect()
    ).ravel()
    shingle_pairs = [(shingles(left, 2), shingles(right, 2)) for left, right in pairs]
    errors = estimates - [
        len(left & right) / len(left | right) for left, right in shingle_pairs
    ]
    assert estimates[0] == 1 and abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    docs = make_documents_df(
        spark,
        [
            replace_random_words(text, 1, 0),
            text,
            text,
            text,
            generate_prose(2, 50),
            None,
            None,
        ],
        [5, 3, 3, None, 3, 8, 9],
    )
    docs = docs.withColumns({name: F.lit("own") for name in ("key", "row", "first")})
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_counts(deduped_df, "doc_id", "text") == Counter(
        [(3, text), (3, generate_prose(2, 50)), (8, None), (9, None)]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
