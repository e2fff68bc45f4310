import base64
import random
from collections import Counter
from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import functions as F

from firmlake.llm.quality import drop_low_quality, evaluate_quality
from firmlake.llm.queries import compression_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    make_documents_df,
    generate_prose,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_data_metrics_match_reference(spark, sample_lake, sample_texts):
    expected = Counter(plain_measures(*row) for row in sample_texts.items())
    assert (
        row_counts(compression_quality(spark, sample_lake), *METRIC_COLUMNS) == expected
    )


def test_metrics_for_edge_case_duplicate_and_long_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a a a a a",
        "x\n \nx\nx\r\n \n",
        "<a> & #b",
        generate_prose(1, 300_000),
        "a b c d e",
    ]
    texts, ids = [*texts, "a b c d e", "a b c d e"], [
        *range(len(texts)),
        len(texts) - 1,
        None,
    ]
    assert row_counts(
        evaluate_quality(make_documents_df(spark, texts, ids)), *METRIC_COLUMNS
    ) == Counter(map(plain_measures, ids, texts))


def test_compression_bands_reject_low_quality_text_that_passes_base_rules(spark):
    # Synthetic data: a log, base64-encoded noise, and a text that is half of each.
    log = "\n".join(
        f"worker-{i}-finished-its-batch-without-any-problems status=ok"
        for i in range(400)
    )
    noise = base64.encodebytes(random.Random(0).randbytes(18_000)).decode()
    quality_df = evaluate_quality(
        make_documents_df(
            spark,
            [
                log,
                noise,
                log + noise,
                generate_prose(1, 12),
                generate_prose(2, 200),
                generate_prose(3, 50_000),
            ],
        )
    )
    rows = quality_df.orderBy("doc_id").collect()
    assert not any(row.base_failed for row in rows)
    assert [row.band_verdict for row in rows] == [
        "repetitive",
        "incompressible",
        "patchy",
        "ok",
        "ok",
        "ok",
    ]
    assert [row.kept for row in rows] == [False, False, False, True, True, True]
    assert rows[3].compression_ratio > rows[1].compression_ratio


def test_compression_bands_reject_short_and_medium_random_texts(spark):
    # Synthetic data: words made of random characters.
    rng = random.Random(0)

    def generate_noise(alphabet, size):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 9)))
            for _ in range(size // 4)
        )[:size]

    texts = [
        generate_noise(ascii_letters + digits, size)
        for size in (200, 256, 512, 1024, 1500) * 10
    ]
    texts += [
        generate_noise(ascii_lowercase, size) for size in (2048, 4096, 65536) * 10
    ]
    quality_df = evaluate_quality(make_documents_df(spark, texts))
    assert row_counts(quality_df, "base_failed", "band_verdict") == {
        (False, "incompressible"): len(texts)
    }


def test_large_alphabet_is_not_classified_as_noise(spark):
    # Synthetic data: CJK ideographs with a Zipf-like frequency distribution.
    ideographs = [chr(0x4E00 + 7 * rank) for rank in range(2500)]
    weights = [1 / rank for rank in range(3, 2503)]
    text = "".join(random.Random(0).choices(ideographs, weights, k=1400))
    row = evaluate_quality(make_documents_df(spark, [text])).first()
    assert row.compression_ratio > 0.55 and row.band_verdict == "ok"


def test_compression_bands_accept_all_documents_labelled_high_quality(
    spark, sample_lake
):
    high_quality_df = spark.read.parquet(f"{sample_lake}/labels.parquet").where(
        "quality = 1"
    )
    assert set(
        row_counts(
            compression_quality(spark, sample_lake).join(high_quality_df, "doc_id"),
            "band_verdict",
        )
    ) == {("ok",)}


def test_colliding_columns_are_overwritten_by_evaluation_but_preserved_by_filter(spark):
    colliding_columns = {name: F.lit("own") for name in ("KEPT", "row", "doc")}
    docs = make_documents_df(spark, [generate_prose(1, 50), "short"]).withColumns(
        colliding_columns
    )
    assert row_counts(evaluate_quality(docs), "doc_id", "kept", "row") == {
        (0, True, "own"): 1,
        (1, False, "own"): 1,
    }
    assert drop_low_quality(docs).collect() == docs.where("doc_id = 0").collect()


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = (
        drop_low_quality(make_documents_df(spark, ["text"]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
