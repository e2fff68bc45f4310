import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmlake.llm import line_dedup, linking
from firmlake.llm.line_dedup import LineDedupConfig, dedup_lines, compute_lsh_buckets
from firmlake.llm.queries import fuzzy_line_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    make_documents_df,
    replace_random_words,
    brute_force_cluster_roots,
    generate_prose,
    has_python_operator,
    table,
    split_words,
)


def brute_force_line_dedup(texts):
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    positions = [
        (doc_id, line_no)
        for doc_id, lines in enumerate(lines_by_doc)
        for line_no, line in enumerate(lines)
        if split_words(line)
    ]
    lines = [lines_by_doc[doc_id][line_no] for doc_id, line_no in positions]
    roots = brute_force_cluster_roots(
        [
            {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
            for line in lines
        ]
    )
    duplicates = {
        position for index, position in enumerate(positions) if roots[index] != index
    }
    deduped_docs = [
        [
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) not in duplicates
        ]
        for doc_id, doc_lines in enumerate(lines_by_doc)
    ]
    return [text and "\n".join(lines) for text, lines in zip(texts, deduped_docs)]


def test_keeps_first_line_of_each_connected_component(
    spark, cluster_like, without_python
):
    long_line = generate_prose(1, 40_000)
    words = generate_prose(2, 120).split()
    chain = [" ".join(words[start : start + 60]) for start in range(0, 60, 3)]
    boilerplate_docs = [
        f"{generate_prose(100 + seed, 20)}\n\n{replace_random_words(generate_prose(3, 60), 1 + seed % 4, seed)}\nHome"
        for seed in range(60)
    ]
    emoji_line = "".join(chr(0x1F300 + offset) for offset in range(100))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_line,
        replace_random_words(long_line, 99, 0),
        *chain[::2],
        *chain[1::2],
        *boilerplate_docs,
        emoji_line,
        emoji_line[5:],
    ]
    result = dedup_lines(make_documents_df(spark, texts))
    assert not has_python_operator(result)
    assert [
        row.text for row in result.orderBy("doc_id").collect()
    ] == brute_force_line_dedup(texts)


@pytest.mark.parametrize("shingles", [10, 100, 1000])
def test_lsh_has_high_recall_at_similarity_threshold(spark, shingles):
    rng = random.Random(0)
    trim_length = shingles // 10
    rows = []
    for pair_id in range(2000):
        line = rng.randbytes(shingles).hex()[: shingles + 7]
        line_pair = (
            (line, line[2 * trim_length :])
            if pair_id % 2
            else (line[trim_length:], line[:-trim_length])
        )
        rows += enumerate(line_pair, 2 * pair_id)
    buckets = compute_lsh_buckets(
        table(spark, rows, "node long, content string"), LineDedupConfig()
    )
    collisions = (
        buckets.groupBy(F.expr("node DIV 2 AS pair"), "bucket")
        .count()
        .where("count > 1")
    )
    assert collisions.select("pair").distinct().count() > 0.993 * 2000


def test_deduplicates_repetitive_lines_regardless_of_length(spark):
    # Synthetic data: horizontal rules, spam and repeated sentences.
    repetitive_lines = [
        f"{generate_prose(seed, 10)}. " * times
        for seed in range(20)
        for times in (2, 40)
    ]
    texts = [
        "-" * 500,
        "-" * 600,
        "buy now " * 300,
        "buy now " * 301,
        *repetitive_lines,
    ]
    deduped_texts = [
        row.text
        for row in dedup_lines(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert deduped_texts[::2] == texts[::2] and set(deduped_texts[1::2]) == {""}


@pytest.mark.parametrize("times", [2, 40])
def test_lsh_has_high_recall_for_repetitive_lines_at_similarity_threshold(spark, times):
    rng, rows = random.Random(0), []
    for pair_id in range(2000):
        # The repeated pattern has 40 distinct shingles, and the suffix adds 10 more.
        pattern = rng.randbytes(20).hex()
        rows += enumerate(
            (pattern * times + pattern[:10], pattern * 40 + "GHIJKLMNOP"), 2 * pair_id
        )
    buckets = compute_lsh_buckets(
        table(spark, rows, "node long, content string"), LineDedupConfig()
    )
    collisions = (
        buckets.groupBy(F.expr("node DIV 2 AS pair"), "bucket")
        .count()
        .where("count > 1")
    )
    num_matched_pairs = collisions.select("pair").distinct().count()
    assert num_matched_pairs > 0.993 * 2000


def test_signatures_avoid_shingle_arrays_and_extra_shuffles(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "store", lambda df: df)
    lines = table(
        spark, [(0, generate_prose(0, 30))], "node long, content string"
    ).repartition("node")
    plan = (
        compute_lsh_buckets(lines, LineDedupConfig())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "array_distinct" not in plan
        and "transform(sequence" not in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "matching", [LineDedupConfig(), LineDedupConfig(bands=35, band_rows=3, seed=7)]
)
def test_equal_sets_share_all_buckets_and_disjoint_sets_share_none(spark, matching):
    # Synthetic data: repeated patterns with 1, 2, 8 and a few hundred distinct shingles.
    repetitive_lines = [
        pattern * times
        for pattern in ("-", "ab", "buy now ", generate_prose(0, 60))
        for times in (9, 200)
    ]
    buckets = compute_lsh_buckets(
        table(spark, list(enumerate(repetitive_lines)), "node long, content string"),
        matching,
    )
    node_ranges = (
        buckets.groupBy("bucket").agg(F.min("node"), F.max("node")).drop("bucket")
    )
    assert Counter(map(tuple, node_ranges.collect())) == {
        (node, node + 1): matching.bands for node in (0, 2, 4, 6)
    }


def test_distinguishes_templated_lines_without_ranking_shingles(spark, monkeypatch):
    monkeypatch.setattr(
        linking,
        "_pairs_by_rare_elements",
        lambda *_: pytest.fail("The shingles were ranked."),
    )
    # Synthetic data: one template with many suffixes, plus a near-duplicate of every fifth line.
    texts = [
        f"{generate_prose(0, 50)} {generate_prose(seed, 14)}" for seed in range(1, 151)
    ]
    texts += [f"{text} more" for text in texts[::5]]
    deduped_texts = [
        row.text
        for row in dedup_lines(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        deduped_texts == brute_force_line_dedup(texts) and deduped_texts.count("") == 30
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = make_documents_df(
        spark, ["b\nnew", "a\nb\na", "a\nb\na", "b\nc", None], [None, 1, 1, 2, 3]
    )
    result = dedup_lines(
        docs.withColumns(
            {name: F.lit("own") for name in ("key", "removed", "line", "n_lines")}
        )
    )
    rows = result.selectExpr(
        "doc_id", "text", "n_lines", "string(removed_lines) AS gone", "removed"
    )
    assert row_counts(rows) == {
        (None, "new", 2, "[0]", "own"): 1,
        (1, "a\nb", 3, "[2]", "own"): 2,
        (2, "c", 2, "[0]", "own"): 1,
        (3, None, 0, "[]", "own"): 1,
    }


def test_removes_all_exact_duplicates_and_keeps_most_distinct_sample_lines(
    spark, sample_lake, sample_texts
):
    input_lines = {line for text in sample_texts.values() for line in text.split("\n")}
    deduped_rows = fuzzy_line_dedup(spark, sample_lake).collect()
    output_counts = Counter(
        line for row in deduped_rows for line in row.text.split("\n") if line
    )
    assert (
        max(output_counts.values()) == 1
        and set(output_counts) <= input_lines
        and len(output_counts) > 0.9 * len(input_lines)
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
