from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmlake.llm.frames import store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    make_documents_df,
    generate_prose,
    split_words,
)


def test_each_stage_consumes_previous_stage_output(spark):
    footer = "This made-up footer stands below more than one page."
    body = generate_prose(2, 200)
    rewrapped = "\n".join(
        " ".join(body.split()[start : start + 10]) for start in range(0, 200, 10)
    )
    texts = [
        f"{generate_prose(1, 100)}\n{footer}",
        body,
        f"{generate_prose(3, 100)}\n{footer}",
        rewrapped,
        body,
        "spam " * 99,
        None,
    ]
    texts, ids = [
        *texts,
        "",
        generate_prose(4, 30_000),
        generate_prose(5, 50),
        generate_prose(5, 50),
    ], [*range(8), None, 9, 9]
    sources = [[None, "web"][i % 2] for i in range(len(texts))]
    colliding_columns = {
        name: F.lit("own")
        for name in ("kept", "n_lines", "removed_lines", "row", "key", "shard", "taken")
    }
    results = [
        make_documents_df(spark, texts, ids, sources).withColumns(colliding_columns)
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], "")))
    docs, filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = results

    assert row_counts(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (0, 1, 2, 3, 4, None, 9, 9)
    )
    assert row_counts(exact_deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (0, 1, 2, 3, None, 9, 9)
    )
    assert row_counts(exact_deduped_df.where("doc_id = 2"), "text", "n_chars") == {
        (generate_prose(3, 100), len(generate_prose(3, 100))): 1
    }
    assert row_counts(near_deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (0, 1, 2, None, 9)
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in df.collect())
        for df in (near_deduped_df, mixed_df)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=1)
    assert row_counts(packed_df.where("start = 0"), "doc_id") == row_counts(
        mixed_df, "doc_id"
    )
    for df in results[:-1]:
        assert df.dtypes == docs.dtypes and set(row_counts(df, *colliding_columns)) == {
            ("own",) * len(colliding_columns)
        }


@pytest.mark.parametrize(
    "stage",
    [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES[1:3]],
)
def test_dedup_stages_preserve_unique_edge_case_texts(spark, stage):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert row_counts(stage(spark, docs, ""), "doc_id", "text") == row_counts(
        docs, "doc_id", "text"
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
