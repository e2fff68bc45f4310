"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

Each distinct line gets a MinHash signature of its character shingles. Lines that share an LSH bucket are compared on
their full shingle sets, and matches are grouped into connected components. No Python runs on the executors.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import (
    document_key,
    pack_keyed_rows,
    let,
    run_with_scratch_cleanup,
    store,
    unpack_rows,
)
from firmlake.llm.linking import (
    SketchFilter,
    SimilarityConfig,
    cluster_bucket_members,
    find_shared_buckets,
)
from firmlake.llm.union_find import with_roots
from firmlake.operators.joins import lookup_join, skew_join
from firmlake.session import setting

# Shingles are sliced from UTF-32, whose fixed width allows indexing a character without scanning the line.
_CHAR_BYTES = 4

# Number of bins to probe when filling an empty signature bin, before falling back to a full scan.
_PROBES = 8

# Sizes, in 64-bit words, of a line's shingle bitmap and of its shorter XOR-folded version.
_BITMAP_WORDS = 64
_FOLDED_WORDS = 8

# Well above this many shingles, a bitmap is too saturated to reject lines that are only 50% similar.
_BITMAP_SHINGLE_LIMIT = 1024

# Spark's fast aggregation hash map holds 65,536 groups by default, fewer than the LSH buckets in one task.
_AGG_HASH_MAP_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20"

# Whole-stage codegen is limited to 100 columns by default, fewer than the bins in a long signature.
_CODEGEN_MAX_FIELDS_CONF = "spark.sql.codegen.maxFields", "256"


@dataclass(frozen=True)
class LineDedupConfig:
    """LSH settings. By default, two lines share a bucket with probability 0.998 at the threshold and 0.99999 at 0.9."""

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 12
    band_rows: int = 4
    seed: int = 0


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, keeping the first of each component by ``doc_id`` and position.

    Adds ``n_lines`` (before removal) and ``removed_lines`` (zero-based positions). Lines are split on ``\\n``; a line
    shorter than a shingle is treated as a single shingle. Lines and shingles are identified by 64-bit hashes.

    Blank lines are always kept. A null text stays null and has no lines. Null ids sort last. Every row is returned,
    and rows with the same id and text count as one document and get the same result. Other columns pass through,
    unless an output column of the same name replaces them.
    """
    removals = run_with_scratch_cleanup(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, config)
    )
    joined = pack_keyed_rows(docs).join(removals, "key", "left")
    text = F.col("row.text")
    removed = F.col("removed")
    line_breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return unpack_rows(
        joined,
        text=F.when(removed.isNull(), text).otherwise(
            let(_split(text), lambda lines: _join_remaining_lines(lines, removed))
        ),
        n_lines=F.coalesce(line_breaks + 1, F.lit(0)).cast("long"),
        removed_lines=F.coalesce(removed, F.array()),
    )


def compute_lsh_buckets(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Materialize the MinHash bands of each ``node``'s ``content`` and return one ``bucket`` row per band.

    Uses one-permutation hashing to avoid hashing every shingle once per MinHash value: each shingle is hashed once
    into one bin, and each bin keeps its minimum. An empty bin copies the first non-empty bin in a random order shared
    by all lines (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). Duplicate
    shingles don't affect the minima, so equal sets get equal signatures without deduplicating the shingles.

    The explode and aggregation compile to one codegen loop, many times faster than higher-order array functions.
    No shuffle is needed if the lines are already partitioned by ``node``.
    """
    band_rows = config.band_rows
    n_bins = config.bands * config.band_rows
    shingles = _explode_shingles(lines, config).selectExpr(
        "*", f"(shingle & {2**32 - 1}L) DIV {2**32 // n_bins + 1} AS bin"
    )
    binned = shingles.groupBy("node").agg(*_aggregate_by_bin("min(shingle)", n_bins))
    binned = binned.withColumn("bins", F.array(*binned.drop("node").columns))
    minhashes = _densify_bins(n_bins, config.seed)
    bands = {
        f"band_{i}": F.xxhash64(F.lit(i), *minhashes[i : i + band_rows])
        for i in range(0, n_bins, band_rows)
    }
    with setting(lines.sparkSession, *_CODEGEN_MAX_FIELDS_CONF):
        band_hashes = store(binned.withColumns(bands).select("node", *bands))
    return band_hashes.select("node", F.explode(F.array(*bands)).alias("bucket"))


def _find_lines_to_remove(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the ``key`` of each document with lines to remove, and the sorted positions of those lines."""
    # Wrap the key in an explode so that the text is hashed once per document rather than once per line.
    keyed = docs.select(F.explode(F.array(document_key())).alias("key"), "text")
    lines = keyed.select(
        "key", F.posexplode(_split(F.col("text"))).alias("position", "line")
    )
    has_word = (F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S")
    lines = lines.where(has_word).selectExpr(
        "xxhash64(line) AS node", "struct(key, position) AS place", "line"
    )

    members = run_with_scratch_cleanup(
        docs.sparkSession, lambda: _find_bucket_members(_distinct_lines(lines), config)
    )
    flagged = lookup_join(
        lines, store(members.selectExpr("node", "true AS wanted").distinct()), "node"
    )
    occurrences = store(
        flagged.selectExpr("node", "place", "if(wanted, line, NULL) AS line")
    )
    contents = store(_distinct_lines(occurrences.where("line IS NOT NULL")))
    similarity = SimilarityConfig(
        config.threshold,
        elements=lambda line: _shingles(line, config.shingle_chars),
        outline=SketchFilter(
            lambda nodes: _build_bitmap_sketches(nodes, config),
            _passes_bitmap_filter(config.threshold),
        ),
    )
    roots = cluster_bucket_members(members, contents, similarity)

    locations = with_roots(occurrences.drop("line"), roots)
    duplicate_roots = store(
        locations.groupBy("root").count().where("count > 1").drop("count")
    )
    locations = store(
        lookup_join(locations, duplicate_roots, "root", "left_semi").select(
            "root", "place"
        )
    )
    first_locations = locations.groupBy("root").agg(F.min("place").alias("first"))
    duplicates = (
        skew_join(locations, first_locations, "root")
        .where("place <> first")
        .select("place.*")
    )
    return duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set("position")).alias("removed")
    )


def _find_bucket_members(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    node_buckets = compute_lsh_buckets(lines, config)
    with setting(lines.sparkSession, *_AGG_HASH_MAP_CONF):
        return find_shared_buckets(node_buckets)


def _aggregate_by_bin(agg_expr: str, n_bins: int) -> list[Column]:
    """Return ``agg_expr`` for each ``bin``, as ``bin_0``, ``bin_1`` and so on. Each row updates only one aggregate."""
    return [
        F.expr(f"{agg_expr} FILTER (WHERE bin = {i}) AS bin_{i}") for i in range(n_bins)
    ]


def _densify_bins(n_bins: int, seed: int) -> list[Column]:
    """Return each bin's minimum hash, filling empty bins from non-empty ones."""
    rng = random.Random(seed)
    probe_orders = zip(
        range(n_bins), *(rng.sample(range(n_bins), n_bins) for _ in range(_PROBES))
    )

    def densify_bin(order: tuple[int, ...]) -> Column:
        rank_fn = f"(value, place) -> if(value IS NULL, NULL, struct(hash(place, {order[0]}) AS rank, value AS value))"
        fallback = f"array_min(transform(bins, {rank_fn})).value"
        return F.expr(f"coalesce({', '.join(f'bin_{i}' for i in order)}, {fallback})")

    return list(map(densify_bin, probe_orders))


def _build_bitmap_sketches(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Build each line's sketch (``outline``): its shingle count, a shingle bitmap, and the XOR-folded bitmap."""
    shingles = _explode_shingles(lines.repartition("node"), config)
    bitmaps = (
        shingles.selectExpr("*", f"shiftright(shingle, 6) & {_BITMAP_WORDS - 1} AS bin")
        .groupBy("node")
        .agg(
            F.count("*").alias("shingles"),
            *_aggregate_by_bin("bit_or(1L << int(shingle & 63))", _BITMAP_WORDS),
        )
    )
    words = [f"coalesce(bin_{i}, 0L)" for i in range(_BITMAP_WORDS)]
    folded = (
        F.expr(f"{' ^ '.join(words[i::_FOLDED_WORDS])} AS word_{i}")
        for i in range(_FOLDED_WORDS)
    )
    sketch = F.struct("shingles", F.array(*map(F.expr, words)).alias("bitmap"), *folded)
    return bitmaps.select(
        "node",
        sketch.alias("outline"),
        (F.col("shingles") <= _BITMAP_SHINGLE_LIMIT).alias("sharp"),
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check whether the Hamming distance between two bitmaps is small enough for the pair to reach ``threshold``.

    Each differing bit, folded or not, implies a shingle that only one line has, so there are no false negatives.
    The folded bitmaps reject most pairs, and the full bitmaps are read only for the rest.
    """
    # Sum as doubles to avoid the overflow check on integer addition.
    folded_diffs = (
        f"double(bit_count(a_outline.word_{i} ^ b_outline.word_{i}))"
        for i in range(_FOLDED_WORDS)
    )
    # A loop is about twice as fast as the unrolled sum.
    merge_fn = "(bits, word) -> bits + bit_count(a_outline.bitmap[word] ^ b_outline.bitmap[word])"
    distance = F.expr(f"aggregate(sequence(0, {_BITMAP_WORDS - 1}), 0, {merge_fn})")
    total_shingles = F.expr("double(a_outline.shingles) + b_outline.shingles")
    max_distance = F.ceil(total_shingles * ((1 - threshold) / (1 + threshold)))
    return (F.expr(" + ".join(folded_diffs)) <= max_distance) & (
        distance <= max_distance
    )


def _explode_shingles(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Explode each ``node`` into one row per ``shingle`` hash."""
    # Wrap the encoding in an explode so that it is evaluated once per line rather than once per shingle.
    encoded = lines.select(
        "node", F.explode(F.array(_encode_utf32(F.col("content")))).alias("wide")
    )
    offsets = encoded.withColumn(
        "start", F.explode(_shingle_offsets(F.col("wide"), config.shingle_chars))
    )
    shingle = _shingle_at(F.col("wide"), F.col("start"), config.shingle_chars)
    return offsets.select(
        "node", F.xxhash64(F.lit(config.seed), shingle).alias("shingle")
    )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("node").agg(F.any_value("line").alias("content"))


def _shingles(line: Column, width: int) -> Column:
    def hash_shingles(utf32: Column) -> Column:
        return F.transform(
            _shingle_offsets(utf32, width),
            lambda start: F.xxhash64(_shingle_at(utf32, start, width)),
        )

    return let(_encode_utf32(line), hash_shingles)


def _encode_utf32(line: Column) -> Column:
    return F.encode(line, "UTF-32")


def _shingle_offsets(utf32: Column, width: int) -> Column:
    last_offset = F.greatest(F.length(utf32) - width * _CHAR_BYTES + 1, F.lit(1))
    return F.sequence(F.lit(1), last_offset, F.lit(_CHAR_BYTES))


def _shingle_at(utf32: Column, start: Column, width: int) -> Column:
    return F.substring(utf32, start, width * _CHAR_BYTES)


def _split(text: Column) -> Column:
    return F.split(text, "\n")


def _join_remaining_lines(lines: Column, removed: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
