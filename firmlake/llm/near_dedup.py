"""Detect near-duplicate documents with b-bit MinHash (Li and König, "b-bit minwise hashing", 2010).

LSH banding generates candidate pairs. Only the lowest bits of each MinHash value are kept, packed into a few longs,
so candidates can be prefiltered with bit counts before any shingle set is shuffled. The remaining pairs are verified
on their full sets. Documents with identical sets are collapsed first, so exact duplicates add no further cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import (
    document_key,
    pack_keyed_rows,
    run_with_scratch_cleanup,
    store,
)
from firmlake.llm.linking import (
    SimilarityConfig,
    cluster_bucket_members,
    find_shared_buckets,
    join_pair_attributes,
)
from firmlake.llm.union_find import with_roots
from firmlake.llm.words import (
    lengths_to_offsets,
    splitmix64,
    split_words,
    rebatch_texts,
    window_hashes,
)
from firmlake.operators.joins import lookup_join, skew_join
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. By default, the false negative rate is about 3e-6 at the threshold and negligible at 0.85.

    ``bits`` must be 1, 2, 4 or 8. A candidate pair is dropped if its estimated similarity is more than ``margin``
    standard errors below the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_rows: int = 6
    bits: int = 2
    margin: float = 5.5
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("A minimum keeps 1, 2, 4 or 8 bits.")

    @property
    def minima(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @property
    def cutoff(self) -> float:
        """The minimum estimated similarity at which a candidate pair is verified."""
        p_collision = 2.0**-self.bits
        p_match = p_collision + (1 - p_collision) * self.threshold
        return self.threshold - self.margin * math.sqrt(
            p_match * (1 - p_match) / self.minima
        ) / (1 - p_collision)

    def estimate(self, left: str, right: str) -> Column:
        """Estimate Jaccard similarity from two packed signature columns, correcting for random collisions."""
        low_bit_mask = (
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )
        mismatch_counts = []
        for word in range(math.ceil(self.minima * self.bits / 64)):
            shifted = (
                f"shiftrightunsigned({left}[{word}] ^ {right}[{word}], {bit})"
                for bit in range(self.bits)
            )
            mismatch_counts.append(
                f"bit_count(({' | '.join(shifted)}) & {low_bit_mask}L)"
            )
        p_collision = 2.0**-self.bits
        return (1 - F.expr(" + ".join(mismatch_counts)) / self.minima - p_collision) / (
            1 - p_collision
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` flag.

    A document's shingle set holds the 64-bit hashes of the distinct ``shingle_words``-word n-grams of its full
    ``text``, after ASCII lowercasing. A shorter text is a single shingle. Documents match if their Jaccard similarity
    is at least ``threshold``, and each group is a connected component of matches.

    A null or blank text has an empty set and matches nothing. Duplicate rows each get the same result, and rows that
    share only an id are separate documents. Null ids sort last, so ``component_id`` is null only if every id in the
    group is null. Other columns are ignored.
    """
    return _find_group_representatives(docs, config).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, from each group found by :func:`find_near_duplicate_groups`."""
    representatives = (
        _find_group_representatives(docs, config)
        .where("key = first")
        .select("key")
        .distinct()
    )
    return (
        pack_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )


def compute_minhash_sketch(text: Column | str, config: MinHashConfig) -> Column:
    """Return a struct of a text's ``n_shingles``, shingle set ``digest``, LSH ``buckets`` and packed ``signature``."""

    @F.arrow_udf(
        "n_shingles long, digest binary, buckets array<long>, signature array<long>"
    )
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            sets = _shingle_sets(texts, config.shingle_words)
            minhashes = _compute_minhashes(sets, config)
            columns = {
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "buckets": _to_long_arrays(_band_keys(minhashes, config.bands)),
                "signature": _to_long_arrays(_pack_low_bits(minhashes, config.bits)),
            }
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return compute_sketches(text)


def _find_group_representatives(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and the smallest key in its group as ``first``."""

    @F.arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            yield _to_long_arrays(_shingle_sets(texts, config.shingle_words))

    def cluster_documents() -> DataFrame:
        texts = docs.select(document_key(), "text")
        sketches = store(
            texts.select(
                "key", compute_minhash_sketch("text", config).alias("sketch")
            ).select("key", "sketch.*")
        )
        sketch_aggs = (
            F.any_value(name).alias(name) for name in ("buckets", "signature")
        )
        deduplicated = (
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("key"), *sketch_aggs)
        )
        nodes = store(deduplicated.withColumn("node", F.monotonically_increasing_id()))

        members = find_shared_buckets(
            nodes.select("node", F.explode("buckets").alias("bucket"))
        )
        candidates = store(
            nodes.join(members.select("node").distinct(), "node").select("key", "node")
        )
        candidate_texts = (
            lookup_join(texts, candidates, "key", "inner")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        contents = store(
            candidate_texts.select("node", hash_shingles("text").alias("content"))
        )

        def prefilter_pairs(pairs: DataFrame) -> DataFrame:
            meets_cutoff = (
                config.estimate("a_signature", "b_signature") >= config.cutoff
            )
            return (
                join_pair_attributes(pairs, nodes, "signature")
                .where(meets_cutoff)
                .select("a", "b")
            )

        roots = cluster_bucket_members(
            members,
            contents,
            SimilarityConfig(config.threshold, screen=prefilter_pairs),
        )
        labelled = with_roots(nodes.select("digest", "key", "node"), roots)
        representatives = skew_join(
            labelled.drop("key"),
            labelled.groupBy("root").agg(F.min("key").alias("first")),
            "root",
        )
        joined = skew_join(
            sketches.select("key", "n_shingles", "digest"),
            representatives,
            "digest",
            "left",
        )
        return joined.select(
            "key", "n_shingles", F.coalesce("first", "key").alias("first")
        )

    return run_with_scratch_cleanup(docs.sparkSession, cluster_documents)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, text_ids = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    windows, is_complete = window_hashes(
        hashes[encoded.indices.to_numpy()], text_ids, width
    )
    # Always keep a text's first window, even if the text is shorter than the window.
    is_shingle = is_complete | (np.diff(text_ids, prepend=-1) != 0)
    shingles = windows[is_shingle]
    offsets = lengths_to_offsets(
        np.bincount(text_ids[is_shingle], minlength=len(texts))
    )
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in pairwise(offsets))
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
        for row in sorted_shingles
    ]


def _compute_minhashes(sets: list[np.ndarray], config: MinHashConfig) -> np.ndarray:
    """Compute one row of MinHash values per set, rehashed so that their low bits are mutually independent."""
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    nonempty = np.flatnonzero(np.diff(offsets))
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = offsets[nonempty]
    # Multiplying by an odd number permutes the 32-bit hashes.
    salts = splitmix64(
        np.arange(1, config.minima + 1, dtype=np.uint64) + np.uint64(config.seed << 32)
    )
    minhashes = np.zeros((len(sets), config.minima), np.uint64)
    permuted = np.empty_like(shingles)
    for i, multiplier in enumerate(salts.astype(np.uint32) | 1):
        minhashes[nonempty, i] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return splitmix64(minhashes + salts)


def _band_keys(minhashes: np.ndarray, n_bands: int) -> np.ndarray:
    return minhashes.reshape(len(minhashes), n_bands, -1).sum(axis=2)


def _pack_low_bits(minhashes: np.ndarray, bits: int) -> np.ndarray:
    per_word = 64 // bits
    low_bits = np.pad(
        minhashes & np.uint64(2**bits - 1),
        [(0, 0), (0, -minhashes.shape[1] % per_word)],
    )
    return (
        low_bits.reshape(len(minhashes), -1, per_word)
        << np.arange(0, 64, bits, dtype=np.uint64)
    ).sum(axis=2)


def _to_long_arrays(rows: np.ndarray | list[np.ndarray]) -> pa.Array:
    offsets = pa.array(lengths_to_offsets([len(row) for row in rows]), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
