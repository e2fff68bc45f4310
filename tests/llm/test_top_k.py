import math
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from firmlake.llm.queries import best_matches
from firmlake.llm.sql import BEST_MATCHES
from firmlake.llm.top_k import SearchConfig, quantize, find_top_k_matches
from tests.llm.support import row_counts, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k=5):
    matches = Counter()
    for query_id in query_ids:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        matches.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )
    return matches


def test_sample_data_top_k_matches_full_scan(spark, sample_lake):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_lake}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert (
            row_counts(best_matches(spark, sample_lake))
            == Counter(connection.sql(BEST_MATCHES).fetchall())
            != {}
        )


@pytest.mark.parametrize("lists", [1, 2, 7])
def test_handles_ties_duplicates_zero_vectors_and_mixed_dimensions_across_tiles(
    spark, cluster_like, lists
):
    rng = random.Random(lists)
    vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(rng.choice([4, 5, 5, 5]))]
        for vec_id in range(-100, 200)
    }
    vectors |= {vec_id: [2, 2, -2, 2, 2] for vec_id in range(0, 200, 2)} | {
        5: [0] * 5,
        15: [],
        25: [-9] * 5,
    }
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    matches_df = find_top_k_matches(
        vectors_df.where("vec_id % 5 = 0"),
        vectors_df,
        SearchConfig(lists=lists, block_rows=64, block_queries=25),
    )
    assert row_counts(matches_df) == brute_force_top_k(vectors, range(-100, 200, 5))


def test_scores_are_exact_beyond_float_precision(spark):
    vectors = {
        0: [2**30 + 1, 1],
        1: [2**30 + 1, 0],
        2: [2**30 + 1, 1],
        3: [-(2**30) - 1, 5],
    }
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    assert row_counts(
        find_top_k_matches(vectors_df, vectors_df, SearchConfig(k=2))
    ) == brute_force_top_k(vectors, vectors, k=2)


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [0.0, 0.5]),
        (2, [0.0, 0.25]),
    ]
    embeddings_df = table(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    ).withColumn("vector", F.lit(0))
    vectors_df = quantize(embeddings_df, 256).withColumn("score", F.lit("own"))
    assert row_counts(find_top_k_matches(vectors_df, vectors_df)) == brute_force_top_k(
        {0: [256, -1], 1: [-256, 0], 2: [0, 128]}, [0, 1, 2]
    )


@pytest.mark.parametrize("vectors", [[], [(0, [1])]])
def test_returns_no_matches_without_candidates(spark, vectors):
    vectors_df = table(spark, vectors, VECTOR_SCHEMA)
    assert find_top_k_matches(vectors_df, vectors_df).collect() == []
