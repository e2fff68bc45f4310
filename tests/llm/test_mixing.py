from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.llm import mixing
from firmlake.llm.mixing import (
    MixConfig,
    sample_without_replacement,
    mix_documents,
    mix_report,
    audit_mix,
    split_quotas,
)
from firmlake.llm.queries import TRAINING_MIX, source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    make_documents_df,
    table,
    split_words,
)
from tests.support.plans import stored_steps

SMALL_BLOCK_MIX = MixConfig(
    (3, 1, 2), volume=1.5, max_epochs=2, block_words=16, shard_blocks=8
)


def make_numbered_texts(sizes):
    return [
        " ".join(f"{doc}.{word}" for word in range(size))
        for doc, size in enumerate(sizes)
    ]


def get_sampled_by_source(report):
    sampled_words = Counter()
    for row in report:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    return sampled_words


def test_redistributes_excess_quota_from_capped_sources(spark):
    # 1,500 words are allocated with weights B 3, a 1, b 2, é 3 and null 1. Once é and B hit their caps, b does too.
    docs = make_documents_df(
        spark,
        make_numbered_texts([50, 400, 250, 300, 0]),
        sources=["B", "a", "b", None, "é"],
    )
    report = mix_report(docs, SMALL_BLOCK_MIX).collect()
    expected = {"B": 100, "a": 450, "b": 500, None: 450, "é": 0}
    assert (
        {row.source: row.target for row in report}
        == expected
        == get_sampled_by_source(report)
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_documents_df(
        spark, make_numbered_texts([100, 100, 100]), sources=["a", None, "c"]
    )
    report = mix_report(
        docs, MixConfig({"a": 1, None: 2, "absent": 5}, volume=0.3)
    ).collect()
    assert get_sampled_by_source(report) == {"a": 30, None: 60, "c": 0}


def test_sample_data_meets_target_word_counts(spark, sample_lake, sample_texts):
    report = source_mix(spark, sample_lake).collect()
    targets = {row.source: row.target for row in report}
    assert {row.doc_id: row.size for row in report} == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in report))
    assert get_sampled_by_source(report) == pytest.approx(targets, abs=0.5)


def test_mix_matches_report_regardless_of_partitioning(spark, cluster_like):
    texts = [*make_numbered_texts([3000, *range(60)]), *EDGE_CASE_TEXTS]
    sources = [["hot", "hot", "b", None, "c"][i % 5] for i in range(len(texts))]
    report = mix_report(
        make_documents_df(spark, texts, sources=sources, partitions=1), SMALL_BLOCK_MIX
    ).collect()
    mixed = mix_documents(
        make_documents_df(spark, texts, sources=sources).repartition(5), SMALL_BLOCK_MIX
    ).collect()
    sampled_words = Counter()
    positions_by_shard = defaultdict(list)
    for row in mixed:
        remaining = iter(split_words(texts[row.doc_id]))
        assert row.taken == len(split_words(row.text)) and all(
            word in remaining for word in split_words(row.text)
        )
        sampled_words[row.doc_id] += row.taken
        positions_by_shard[row.shard].append(row.position)
    assert sampled_words == Counter({row.doc_id: row.taken for row in report})
    assert len(positions_by_shard) > 20 and all(
        positions == sorted(positions) for positions in positions_by_shard.values()
    )


def test_source_mix_counts_words_in_output_text(spark, tmp_path, monkeypatch):
    docs = make_documents_df(spark, make_numbered_texts([100]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    # Simulate a slicing bug that returns two words instead of fifty in the second epoch.
    monkeypatch.setattr(mixing, "_words_of", lambda text, spans: F.lit("two words"))
    assert row_counts(source_mix(spark, str(tmp_path)), "target", "taken") == {
        (100 * TRAINING_MIX.volume, 102): 1
    }


def test_audit_covers_all_shards_and_materializes_text_once(spark):
    docs = make_documents_df(
        spark, make_numbered_texts([300, *range(40)]), sources=["a", *["b", None] * 20]
    )
    with stored_steps() as steps:
        audit = sorted(audit_mix(docs, SMALL_BLOCK_MIX).collect())
    report = sorted(mix_report(docs, SMALL_BLOCK_MIX).collect())
    assert [(row.doc_id, row.taken) for row in audit] == [
        (row.doc_id, row.taken) for row in report
    ]
    assert len({shard for row in audit for shard in row.shards}) > 8
    assert sum("text:string" in step.schema.simpleString() for step in steps) == 1


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs = make_documents_df(spark, ["a b", "a b", " c\nd "], [1, 1, None])
    docs = docs.withColumns(
        {name: F.lit("own") for name in ("size", "stream", "number", "epoch")}
    )
    rows = row_counts(
        mix_documents(docs, MixConfig([1], volume=2, max_epochs=2)),
        "doc_id",
        "text",
        "epoch",
        "size",
    )
    expected_per_epoch = [(1, "a b"), (1, "a b"), (None, " c\nd ")]
    assert rows == Counter(
        (*doc, epoch, "own") for doc in expected_per_epoch for epoch in (0, 1)
    )


def test_split_quotas_balances_shards_with_disjoint_draws(spark, monkeypatch):
    quotas = {"a": 700, "b": 299, None: 4}
    rows = [((source,), draws) for source, draws in quotas.items()]
    quotas_df = table(spark, rows, "stream struct<source string>, draws long")
    allocations = split_quotas(quotas_df, SMALL_BLOCK_MIX).collect()
    shard_sizes, draws = Counter(), defaultdict(list)
    for row in allocations:
        shard_sizes[row.shard] += row.draws
        draws[row.stream.source] += range(row.first_draw, row.first_draw + row.draws)
    assert sorted(shard_sizes) == list(range(126)) and set(shard_sizes.values()) == {
        7,
        8,
    }
    assert {source: sorted(indices) for source, indices in draws.items()} == {
        source: [*range(quota)] for source, quota in quotas.items()
    }
    monkeypatch.setattr(mixing, "LEVELS_PER_TASK", 2)
    assert set(split_quotas(quotas_df, SMALL_BLOCK_MIX).collect()) == set(allocations)


@pytest.mark.parametrize("scale", [1, 10**8])
def test_sampling_has_hypergeometric_mean_and_variance(scale):
    rng = np.random.default_rng(0)
    counts = np.array([12, 6, 2]) * scale
    sample_size = 8 * scale
    samples = np.array(
        [sample_without_replacement(counts, sample_size, rng) for _ in range(600)]
    )
    proportions = counts / counts.sum()
    total = counts.sum()
    assert (
        (samples.sum(axis=1) == sample_size).all()
        and (samples >= 0).all()
        and (samples <= counts).all()
    )
    assert samples.mean(axis=0) == pytest.approx(sample_size * proportions, rel=0.1)
    variances = (
        sample_size
        * proportions
        * (1 - proportions)
        * (total - sample_size)
        / (total - 1)
    )
    assert samples.var(axis=0) == pytest.approx(variances, rel=0.2)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input(spark, texts):
    report = mix_report(make_documents_df(spark, texts), SMALL_BLOCK_MIX)
    assert [(row.target, row.taken) for row in report.collect()] == [(0, 0)] * len(
        texts
    )
