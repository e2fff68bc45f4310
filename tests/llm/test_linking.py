import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from firmlake.llm import linking
from firmlake.llm.frames import store
from firmlake.llm.linking import (
    SketchFilter,
    SimilarityConfig,
    cluster_bucket_members,
    find_shared_buckets,
)
from firmlake.llm.union_find import find_roots
from firmlake.operators import joins
from tests.llm.support import brute_force_cluster_roots, table


def cluster_in_single_bucket(spark, sets, **options):
    rows = [(node, 0, sorted(elements)) for node, elements in enumerate(sets)]
    nodes = store(table(spark, rows, "node long, bucket long, content array<long>"))
    roots = dict(
        cluster_bucket_members(
            find_shared_buckets(nodes.drop("content")),
            nodes,
            SimilarityConfig(0.8, **options),
        ).collect()
    )
    return [roots.get(node, node) for node in range(len(sets))]


def test_union_find_handles_shuffled_chain_sorted_chain_and_star_graphs(
    spark, without_python, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", 0)
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *pairwise(range(300, 400)),
        *((999, node) for node in range(500, 600)),
        (700, 700),
    ]
    expected = {node: 0 for node in range(1, 200)} | {
        node: 300 for node in range(301, 400)
    }
    expected |= {node: 500 for node in [*range(501, 600), 999]}
    assert (
        dict(find_roots(table(spark, edges + edges[:9], "a long, b long")).collect())
        == expected
    )


@pytest.mark.parametrize("small_bucket", [2, 1000])
def test_clustering_within_bucket_matches_brute_force(
    spark, cluster_like, monkeypatch, small_bucket
):
    monkeypatch.setattr(linking, "SMALL_BUCKET", small_bucket)
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(start, start + 25), rng.randint(17, 22)))
        for start in (0, 9, 50)
        for _ in range(30)
    ]
    sets += [{100, 101, 102, 103}, {100, 101, 102, 103, 104}]
    expected = brute_force_cluster_roots(sets)
    assert 10 < len(set(expected)) < 80 and expected[-1] == len(sets) - 2
    assert cluster_in_single_bucket(spark, sets) == expected


@pytest.mark.parametrize("partners", [20, 1000])
def test_finds_all_matches_across_selective_and_nonselective_sketches(
    spark, cluster_like, monkeypatch, partners
):
    monkeypatch.setattr(linking, "OUTLINED_PARTNERS", partners)
    sets = [
        set(range(20 * pair_id, 20 * pair_id + size))
        for pair_id in range(15)
        for size in (8, 10)
    ] + [{999}]
    # Cover matching pairs where both, one or neither of the sketches is selective (`sharp`).
    size_filter = SketchFilter(
        lambda nodes: nodes.selectExpr(
            "node", "size(content) AS outline", "node % 5 < 2 AS sharp"
        ),
        F.expr("5 * least(a_outline, b_outline) >= 4 * greatest(a_outline, b_outline)"),
    )
    assert cluster_in_single_bucket(spark, sets, outline=size_filter) == [
        node - node % 2 for node in range(31)
    ]


def test_compares_few_outliers_with_large_cluster_without_ranking_elements(
    spark, monkeypatch
):
    monkeypatch.setattr(
        linking,
        "_pairs_by_rare_elements",
        lambda *_: pytest.fail("The elements were ranked."),
    )
    near_duplicates = [{*range(40), 1000 + index} for index in range(700)]
    # The first outlier matches exactly one near-duplicate, which is not the bucket representative.
    outliers = [{*range(8, 40), 1000}, {*range(20)}]
    noop_filter = SketchFilter(
        lambda nodes: nodes.selectExpr("node", "0 AS outline", "true AS sharp"),
        F.lit(True),
    )
    assert cluster_in_single_bucket(
        spark, outliers + near_duplicates, outline=noop_filter
    ) == [0, 1, *[0] * 700]


def test_nodes_sharing_multiple_buckets_are_paired_once(spark, monkeypatch):
    candidate_pairs = []
    monkeypatch.setattr(
        linking,
        "_each_once",
        lambda pairs: candidate_pairs.extend(pairs.collect()) or pairs,
    )
    contents = store(
        table(
            spark,
            [(node, [node]) for node in range(4)],
            "node long, content array<long>",
        )
    )
    members = find_shared_buckets(
        contents.selectExpr("node", "explode(sequence(1L, 5L)) AS bucket")
    )
    noop_filter = SketchFilter(
        lambda nodes: nodes.selectExpr("node", "0 AS outline", "true AS sharp"),
        F.lit(True),
    )
    cluster_bucket_members(
        members, contents, SimilarityConfig(0.8, outline=noop_filter)
    )
    assert sorted(map(sorted, candidate_pairs)) == [[0, 1], [0, 2], [1, 2]]


def test_large_groups_of_near_duplicates_and_templates_need_few_comparisons(spark):
    near_duplicates = [{*range(40), 1000 + index} for index in range(600)]
    templates = [
        {*range(40), *range(2000 + 12 * index, 2012 + 12 * index)}
        for index in range(600)
    ]
    candidate_dfs = []
    roots = cluster_in_single_bucket(
        spark,
        templates + near_duplicates,
        screen=lambda pairs: candidate_dfs.append(pairs) or pairs,
    )
    assert roots == [*range(600), *[600] * 600]
    assert sum(pairs.count() for pairs in candidate_dfs) < 2400
