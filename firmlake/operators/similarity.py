"""An exact similarity self-join on the trigrams of names."""

import math
from collections.abc import Iterator
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.session import setting
from firmlake.tasks import register_pickle_by_value, add_arrow_columns
from firmlake.workspace import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

ALPHABET = " " + digits + ascii_uppercase
_TRIGRAMS = len(ALPHABET) ** 3

# A single-trigram block with more names than this is split by adding a second trigram to the blocking key.
HOT_BLOCK_THRESHOLD = 32

# Names with more trigrams than this would generate too many trigram pairs, so they use single-trigram keys.
_MAX_PAIRED_SIZE = 64

# Tolerance that prevents floating-point error from filtering out true matches.
_EPSILON = 1e-9

# Columns holding the 64-bit words of a name's trigram bitmap.
_BITMAP_WORDS = ["bits_0", "bits_1"]

# Target number of prefix trigrams per task, low enough to sort their pairs in memory.
_TRIGRAMS_PER_TASK = 250_000

# Lets a join skip the shuffle when both sides are already co-partitioned on one of the join keys.
_COPARTITION_CONF = "spark.sql.requireAllClusterKeysForCoPartition", "false"


def find_similar_names(
    names_df: DataFrame,
    group_col: str,
    threshold: float,
    crowded: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find all pairs of distinct names in a group with a trigram Jaccard similarity of at least ``threshold``.

    ``names_df`` must have ``group_col`` and a ``name`` column limited to ``ALPHABET``. The result has the group,
    ``name_a`` and ``name_b`` (with ``name_a < name_b``), and the exact ``similarity``. There are no false negatives.

    Candidates come from prefix filtering: similar names must share one of their rarest trigrams, or two if
    the prefix is extended by one. Blocking on these also spreads a large group over thousands of join keys.
    Length and positional filters (Xiao et al., "Efficient similarity joins for near duplicate detection",
    2008) and a bitmap filter (Sandes et al., "Bitmap filter", 2017) prune nearly all candidates before
    their trigram sets are compared.
    """
    lower_bound = threshold - _EPSILON
    min_overlap = f"{lower_bound / (1 + lower_bound)}D * (short_size + long_size)"
    hamming_distance = " + ".join(
        f"bit_count(short_{word} ^ long_{word})" for word in _BITMAP_WORDS
    )
    candidates_df = (
        generate_candidate_pairs(names_df, group_col, lower_bound, crowded)
        .where(f"short_size + long_size - ({hamming_distance}) >= 2 * {min_overlap}")
        .where(
            f"least(short_size - short_skipped, long_size - long_skipped) >= {min_overlap}"
        )
        .where("short_size < long_size OR (short_size = long_size AND short < long)")
        .where("short_group = long_group")
        .selectExpr(
            f"short_group AS {group_col}",
            "least(short, long) AS name_a",
            "greatest(short, long) AS name_b",
        )
        .distinct()
    )
    with setting(names_df.sparkSession, *_COPARTITION_CONF):
        candidates_df = materialize(candidates_df)
    return add_arrow_columns(
        candidates_df, "similarity double", _jaccard_similarities
    ).where(F.col("similarity") >= threshold)


def generate_candidate_pairs(
    names_df: DataFrame,
    group_col: str,
    lower_bound: float,
    crowded: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return one row per pair of names and shared blocking key. The row count measures the cost of the join.

    Each name is shuffled once per prefix trigram, regardless of block size. The far more numerous trigram pairs
    are generated after the shuffle, in the partition that holds their first trigram.
    """
    names_df = materialize(names_df.distinct())
    signatures_df, num_prefix_trigrams = materialize_with_metrics(
        _with_signatures(
            ensure_scan_parallelism(names_df), _rank_trigrams_by_rarity(names_df)
        ),
        f"coalesce(sum({_prefix_length_expr(lower_bound)}), 0)",
    )
    num_partitions = max(
        names_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_prefix_trigrams / _TRIGRAMS_PER_TASK),
    )
    is_hot_block = F.count("*").over(Window.partitionBy("single")) > crowded
    prefixes_df = (
        _explode_prefix_trigrams(signatures_df, group_col, lower_bound)
        .repartition(num_partitions, "single")
        .withColumn("is_crowded", is_hot_block)
    )

    def filter_to_prefix(overlap_ratio: float) -> DataFrame:
        return prefixes_df.selectExpr(
            "*", f"{_prefix_length_expr(overlap_ratio)} AS rarest"
        ).where("skipped < rarest")

    # The shorter name determines whether a pair joins on one trigram or two, so the longer side covers both cases.
    use_pair_keys = f"is_crowded AND size BETWEEN 2 AND {_MAX_PAIRED_SIZE}"
    short_df = _generate_blocking_keys(
        filter_to_prefix(2 * lower_bound / (1 + lower_bound)),
        "short",
        group_col,
        f"NOT ({use_pair_keys})",
        use_pair_keys,
    )
    long_df = _generate_blocking_keys(
        filter_to_prefix(lower_bound),
        "long",
        group_col,
        by_one=f"NOT ({use_pair_keys}) OR size * {lower_bound}D <= 1",
        by_two=f"is_crowded AND size * {lower_bound}D <= {_MAX_PAIRED_SIZE}",
    )
    # Force a sort-merge join: the planner underestimates the size after explode and might otherwise broadcast.
    return long_df.join(short_df.hint("merge"), ["point", "single"])


def _prefix_length_expr(overlap_ratio: float) -> str:
    """Return SQL for the prefix length needed to find matches that share ``overlap_ratio`` of a name's trigrams."""
    return f"size - int(ceil({overlap_ratio}D * size)) + 1"


def _explode_prefix_trigrams(
    signatures_df: DataFrame, group_col: str, overlap_ratio: float
) -> DataFrame:
    """Return one row per prefix trigram, with ``grams`` sliced to that trigram and those it can be paired with."""
    return (
        signatures_df.selectExpr(
            "*",
            f"posexplode(slice(grams, 1, {_prefix_length_expr(overlap_ratio)})) AS (skipped, first)",
        )
        .withColumn("single", F.xxhash64(group_col, "first"))
        .withColumn(
            "grams",
            F.expr(
                f"slice(grams, skipped + 1, {_prefix_length_expr(overlap_ratio)} - skipped + 1)"
            ),
        )
        .drop("first")
    )


def _generate_blocking_keys(
    prefixes_df: DataFrame, side: str, group_col: str, by_one: str, by_two: str
) -> DataFrame:
    """Return one row per name and blocking key (``point``): a prefix trigram, alone or paired with a later one."""
    num_keys_expr = f"IF({by_one}, 1, 0) + IF({by_two}, rarest - skipped, 0)"
    # A single trigram is encoded as a pair with itself.
    paired_df = prefixes_df.selectExpr(
        "*", f"explode(slice(grams, IF({by_one}, 1, 2), {num_keys_expr})) AS second"
    )
    return paired_df.selectExpr(
        "single",
        "xxhash64(single, second) AS point",
        f"{group_col} AS {side}_group",
        f"name AS {side}",
        *(
            f"{column} AS {side}_{column}"
            for column in ("size", "skipped", *_BITMAP_WORDS)
        ),
    )


def _rank_trigrams_by_rarity(names_df: DataFrame) -> np.ndarray:
    """Rank every possible trigram, rarest first. The alphabet size bounds the data collected to the driver."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_TRIGRAMS, np.int64)
        for batch in batches:
            frequencies += np.bincount(
                _encode_trigrams(batch["name"])[1], minlength=_TRIGRAMS
            )
        yield pa.record_batch(
            {"gram": np.flatnonzero(frequencies), "uses": frequencies[frequencies > 0]}
        )

    counts_table = (
        names_df.select("name")
        .mapInArrow(count_trigrams, "gram long, uses long")
        .groupBy("gram")
        .sum("uses")
        .toArrow()
    )
    frequencies = np.zeros(_TRIGRAMS, np.int64)
    frequencies[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _with_signatures(names_df: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Add the sorted ranks of each name's distinct trigrams (``grams``), their count (``size``) and their bitmap."""

    def compute_signatures(batch: pa.RecordBatch) -> list:
        row_indices, grams = _encode_trigrams(batch["name"])
        row_indices, grams = np.divmod(
            _distinct_row_trigrams(row_indices, ranks[grams]), _TRIGRAMS
        )
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        bitmaps = np.zeros((len(_BITMAP_WORDS), len(batch)), np.int64)
        np.bitwise_or.at(
            bitmaps, (grams // 64 % len(_BITMAP_WORDS), row_indices), 1 << grams % 64
        )
        return [pa.ListArray.from_arrays(offsets, grams), np.diff(offsets), *bitmaps]

    bitmap_schema = ", ".join(f"{word} long" for word in _BITMAP_WORDS)
    return add_arrow_columns(
        names_df, f"grams array<int>, size int, {bitmap_schema}", compute_signatures
    )


def _jaccard_similarities(pairs: pa.RecordBatch) -> list[np.ndarray]:
    grams_a, grams_b = (
        _distinct_row_trigrams(*_encode_trigrams(pairs[side]))
        for side in ("name_a", "name_b")
    )
    intersection = np.intersect1d(grams_a, grams_b, assume_unique=True)
    size_a, size_b, overlap = (
        np.bincount(grams // _TRIGRAMS, minlength=len(pairs))
        for grams in (grams_a, grams_b, intersection)
    )
    return [overlap / (size_a + size_b - overlap)]


def _distinct_row_trigrams(row_indices: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Return the sorted, deduplicated (row index, trigram) pairs, each packed into one integer."""
    pairs = np.sort(row_indices * _TRIGRAMS + grams)
    return pairs[np.diff(pairs, prepend=-1) > 0]


def _encode_trigrams(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and integer ID (below ``_TRIGRAMS``) of every trigram in ``names``."""
    texts = names.fill_null("").to_pylist()
    translation_table = bytes.maketrans(ALPHABET.encode(), bytes(range(len(ALPHABET))))
    char_codes = np.frombuffer(
        "".join(texts).encode("ascii").translate(translation_table), np.uint8
    ).astype(np.int64)
    row_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    trigram_ids = (char_codes[:-2] * len(ALPHABET) + char_codes[1:-1]) * len(
        ALPHABET
    ) + char_codes[2:]
    is_within_name = row_indices[:-2] == row_indices[2:]
    return row_indices[:-2][is_within_name], trigram_ids[is_within_name]
