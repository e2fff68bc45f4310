"""Synthetic test data and reference implementations for the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases for whitespace, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\n\nTwo  WORDS\n",
    "no break \u0085next line　wide   \x1cunit\x00null",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ß ﬁ é ́alone ﻿mark 汉字かな 🙂🙂 👩‍👩‍👧",
    "it's we'LL 'd 12345 ½ x²  \n \n\n  end ",
    "a <|endoftext|> b<|startoftext|>c  <|endoftext|>\n<|ENDOFTEXT|> <|endoftext",
    "aaaaaaa aaaaaaaa ....... !!!!!!!! " + "z" * 5000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text that compresses like prose and shares no long passage with text from other seeds."""
    rng = random.Random(seed)
    syllables = (
        "an be cor de en fi gal ho in ju ka lo men no or pa que ri sto tur".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**5)}"
    return " ".join(words)


def make_documents_df(spark, texts, ids=None, sources=None, partitions=3) -> DataFrame:
    """Create a DataFrame of documents. By default, IDs start at 0 and all documents share one source."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (*row[:2], None, row[2], row[1] and len(row[1]) or None)
        for row in zip(ids, texts, sources, strict=True)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA, partitions)


def table(spark, rows, schema_ddl: str, partitions=3) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(partitions)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally restricted to ``columns``."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def brute_force_cluster_roots(
    sets: list[set], threshold_percent: int = 80
) -> list[int]:
    """Return the lowest index in each set's connected component, using all-pairs Jaccard similarity."""
    roots = list(range(len(sets)))
    for left, right in combinations(range(len(sets)), 2):
        intersection_size = len(sets[left] & sets[right])
        if intersection_size and 100 * intersection_size >= threshold_percent * len(
            sets[left] | sets[right]
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def has_python_operator(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
