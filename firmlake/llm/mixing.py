"""Mix sources to target weights, and shard the mix using a multivariate hypergeometric splitting tree.

Each source's documents are shuffled, concatenated into one word stream and split into blocks. Its quota is filled
with the first N draws from a series of block permutations, one per epoch. A binary tree recursively halves the shard
range and splits the quotas by sampling without replacement. As a result, shards are equal in size, quotas are met
exactly, each draw goes to only one shard, and shard composition is distributed as after a global shuffle.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.frames import (
    let,
    run_with_scratch_cleanup,
    store,
    store_with_metrics,
    unpack_rows,
    with_running_total,
)
from firmlake.llm.words import split_words, rebatch_texts
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import skew_join
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A prime larger than any block count, so that modular multiplication by it permutes the block indices.
_STRIDE = 10**18 + 9

# Number of tree levels a task expands before its nodes are redistributed across the cluster.
LEVELS_PER_TASK = 8

# An audit builds the shards in this many batches, so that only one batch of the mix is on disk at a time.
_AUDIT_BATCHES = 4


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings. A budget of ``volume`` times the total word count is split across sources by weight. Each
    source is capped at ``max_epochs`` times its own size, and the excess is redistributed to the others by weight.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is instead cycled over the sources in
    code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix, with one row per sampled document and epoch, in training order within each shard.

    Adds ``epoch``, ``taken`` (word count), ``shard`` and ``position`` (of the block in the shard). A partially sampled
    document has its ``text`` trimmed to the sampled words; one spanning several sampled blocks goes with the first.

    A null source is treated like any other. Null and blank texts are never sampled. Every row is a separate document,
    even with a null or duplicate id. Other columns pass through, unless an output column of the same name replaces
    them. The result is deterministic regardless of input partitioning.
    """
    sized_docs = _store_with_sizes(docs, config, F.struct("*").alias("row"))
    mixed = _build_mixed_rows(
        sized_docs,
        run_with_scratch_cleanup(
            docs.sparkSession,
            lambda: _compute_epoch_spans(
                sized_docs, compute_source_targets(sized_docs, config), config
            ),
        ),
    )
    return unpack_rows(
        mixed, **{name: F.col(name) for name in ("epoch", "taken", "shard", "position")}
    )


def audit_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build every shard of the mix and compute the :func:`mix_report` columns from the actual output.

    ``taken`` is the word count of a row's mixed texts, and ``shards`` lists the shards that contain them. The texts
    are counted as their shards are built, then discarded.
    """

    def run_audit() -> DataFrame:
        sized_docs = _store_with_sizes(
            docs, config, F.struct("doc_id", "text").alias("row")
        )
        targets = compute_source_targets(sized_docs, config)
        epoch_spans = run_with_scratch_cleanup(
            docs.sparkSession, lambda: _compute_epoch_spans(sized_docs, targets, config)
        )

        def count_batch_words(batch: int) -> DataFrame:
            mixed = _build_mixed_rows(
                sized_docs,
                epoch_spans.where(f"spans[0].shard % {_AUDIT_BATCHES} = {batch}"),
            )
            return store(
                mixed.select(
                    "number", "shard", _count_words("row.text").alias("length")
                )
            )

        word_counts = union_by_name(*map(count_batch_words, range(_AUDIT_BATCHES)))
        return _aggregate_document_totals(
            sized_docs.withColumn("doc_id", F.col("row.doc_id")).drop("row"),
            targets,
            word_counts,
        )

    return run_with_scratch_cleanup(docs.sparkSession, run_audit)


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how much of each row :func:`mix_documents` samples, and into which shards, without shuffling any text.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the source's ``target``, ``taken`` (including
    repeats) and the ``shards`` that sample the row. For each source, ``taken`` sums to the rounded target.
    """

    def build_report() -> DataFrame:
        sized_docs = _store_with_sizes(docs, config, F.col("doc_id"))
        targets = compute_source_targets(sized_docs, config)
        return _aggregate_document_totals(
            sized_docs, targets, _sample_spans(sized_docs, targets, config)
        )

    return run_with_scratch_cleanup(docs.sparkSession, build_report)


def compute_source_targets(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each ``stream``'s ``source_size`` and ``target`` word count.

    Uses water-filling: the words per unit of weight are increased until no further source reaches its cap.
    """
    sources = sized_docs.groupBy("stream").agg(F.sum("size").alias("source_size"))
    weighted, total_words = store_with_metrics(
        _assign_source_weights(sources, config.weights), "sum(source_size)"
    )
    capacity = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= level * weight)
        capped_words, uncapped_weight = weighted.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (config.volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return weighted.select(
                "stream",
                "source_size",
                F.least(capacity, level * weight).alias("target"),
            )
        level = next_level


def sample_without_replacement(
    counts: np.ndarray, wanted: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of size ``wanted``, without NumPy's limit of one billion items.

    Takes a Bernoulli sample, then adds or removes items uniformly at random to reach the exact size. Both steps treat
    all items symmetrically, so every subset of that size is equally likely.
    """
    sampled = rng.binomial(counts, wanted / max(counts.sum(), 1))
    shortfall = wanted - int(sampled.sum())
    pool = counts - sampled if shortfall > 0 else sampled
    indices = np.searchsorted(
        np.cumsum(pool),
        rng.choice(pool.sum(), abs(shortfall), replace=False),
        side="right",
    )
    return sampled + np.sign(shortfall) * np.bincount(indices, minlength=len(counts))


def split_quotas(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Split each ``stream``'s ``draws`` into one contiguous range per ``shard``, starting at ``first_draw``.

    Each tree node holds one draw count per source and has its own random generator.
    """
    quotas, total_draws = store_with_metrics(
        quotas.where("draws > 0"), "coalesce(sum(draws), 0)"
    )
    n_shards = max(1, math.ceil(total_draws / config.shard_blocks))

    def split_range(
        low: int, high: int, offsets: np.ndarray, draws: np.ndarray, levels: int
    ) -> Iterator[tuple]:
        if high - low == 1 or not levels:
            yield low, high, offsets, draws
            return
        middle = (low + high) // 2
        rng = np.random.default_rng([config.seed, low, high])
        left = sample_without_replacement(
            draws, total_draws * middle // n_shards - total_draws * low // n_shards, rng
        )
        yield from split_range(low, middle, offsets, left, levels - 1)
        yield from split_range(middle, high, offsets + left, draws - left, levels - 1)

    def split_node(key: tuple[pa.Scalar, ...], node: pa.Table) -> pa.Table:
        node, children = node.sort_by("source"), []
        draw_ranges = node["first_draw"].to_numpy(), node["draws"].to_numpy()
        for low, high, offsets, draws in split_range(
            key[0].as_py(), key[1].as_py(), *draw_ranges, levels_per_task
        ):
            nonzero = np.flatnonzero(draws)
            bounds = {
                "low": np.full(len(nonzero), low),
                "high": np.full(len(nonzero), high),
            }
            children.append(
                bounds
                | {
                    "source": node["source"].take(nonzero),
                    "first_draw": offsets[nonzero],
                    "draws": draws[nonzero],
                }
            )
        return pa.concat_tables(map(pa.table, children))

    levels_per_task = LEVELS_PER_TASK
    nodes = quotas.selectExpr(
        "0L AS low",
        f"{n_shards}L AS high",
        "stream.source",
        "0L AS first_draw",
        "draws",
    )
    for _ in range(0, (n_shards - 1).bit_length(), levels_per_task):
        schema = "low long, high long, source string, first_draw long, draws long"
        nodes = nodes.groupBy("low", "high").applyInArrow(split_node, schema)
    return nodes.selectExpr(
        "low AS shard", "struct(source) AS stream", "first_draw", "draws"
    )


def _compute_epoch_spans(
    sized_docs: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Collect the sampled word ``spans`` and their total length (``taken``) for each row and ``epoch``."""
    by_row_and_epoch = _sample_spans(sized_docs, targets, config).groupBy(
        "number", "epoch"
    )
    return by_row_and_epoch.agg(
        F.expr(
            "sort_array(collect_list(struct(start, length, shard, position, lead))) AS spans"
        ),
        F.sum("length").alias("taken"),
    )


def _build_mixed_rows(sized_docs: DataFrame, epoch_spans: DataFrame) -> DataFrame:
    """Return each sampled ``row`` with its ``number`` and sampled text, in training order within each shard."""
    sampled = sized_docs.join(epoch_spans, "number")
    is_fully_sampled = F.col("taken") == F.col("size")
    first_span = F.col("spans")[0]
    text = F.when(is_fully_sampled, F.col("row.text")).otherwise(
        _words_of(F.col("row.text"), F.col("spans"))
    )
    mixed = sampled.select(
        F.col("row").withField("text", text).alias("row"),
        "number",
        "epoch",
        "taken",
        *(first_span[name].alias(name) for name in ("shard", "position", "lead")),
    )
    return mixed.repartition("shard").sortWithinPartitions("shard", "position", "lead")


def _aggregate_document_totals(
    sized_docs: DataFrame, targets: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return each row with its source's target, and the total ``length`` and distinct shards of its spans."""
    by_row = spans.groupBy("number")
    totals = by_row.agg(
        F.sum("length").alias("taken"),
        F.sort_array(F.collect_set("shard")).alias("shards"),
    )
    joined = skew_join(sized_docs, targets, "stream").join(totals, "number", "left")
    total_exprs = "coalesce(taken, 0) AS taken", "coalesce(shards, array()) AS shards"
    return joined.selectExpr(
        "doc_id", "size", "source_size", "target", *total_exprs, "stream.source"
    )


def _count_words(column: str) -> Column:
    @F.arrow_udf("long")
    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            yield pa.array(np.bincount(split_words(texts)[1], minlength=len(texts)))

    return count_words(column)


def _store_with_sizes(docs: DataFrame, config: MixConfig, payload: Column) -> DataFrame:
    """Materialize ``payload`` with each row's ``stream``, ``size``, random sort key (``lot``) and unique ``number``."""
    # Wrap the source in a struct to make it a null-safe join key.
    stream = F.struct(F.col("source").cast("string").alias("source")).alias("stream")
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot")
    sized_docs = docs.select(
        payload, stream, _count_words("text").alias("size"), sort_key
    )
    return store(sized_docs.withColumn("number", F.monotonically_increasing_id()))


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = F.col("stream.source")
    if isinstance(weights, Mapping):
        rows = [((source,), float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "stream struct<source string>, weight double"
        )
        return sources.join(source_weights, "stream", "left").fillna(0.0, "weight")
    ranked = with_running_total(
        sources.withColumn("all", F.lit(0)),
        "rank",
        F.lit(1),
        "all",
        [name.asc_nulls_last()],
    )
    cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked.select(
        "stream",
        "source_size",
        cycle[(F.col("rank") % len(weights)).cast("int")].alias("weight"),
    )


def _sample_spans(
    sized_docs: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one span for each overlap between a sampled block and a row.

    A span covers ``length`` words, beginning at offset ``start`` in the row and at offset ``lead`` in the block.
    """
    block_size = config.block_words
    quotas = targets.where("source_size > 0").selectExpr(
        "stream",
        "source_size",
        "bigint(round(target)) AS quota",
        f"source_size DIV {block_size} AS full_blocks",
        f"(source_size + {block_size - 1}) DIV {block_size} AS blocks",
    )
    draws_expr = f"quota DIV source_size * blocks + (quota % source_size + {block_size - 1}) DIV {block_size} AS draws"
    draws = split_quotas(quotas.selectExpr("stream", draws_expr), config).repartition(
        "shard"
    )
    draws = draws.selectExpr(
        "shard",
        "stream",
        "explode(sequence(first_draw, first_draw + draws - 1)) AS draw",
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "stream", "draw"), "stream", "draw"
    )
    draws = draws.withColumn("position", F.row_number().over(shard_window) - 1)

    nonempty_docs = sized_docs.where("size > 0").select(
        "number", "stream", "size", "lot"
    )
    doc_offsets = with_running_total(
        nonempty_docs,
        "before",
        F.col("size"),
        "stream",
        [F.col("lot"), F.col("number")],
    )
    # A stream's trailing partial block is sampled last in each epoch, and the quota may end mid-block.
    permuted = f"bigint(pmod(block * {_STRIDE}BD + xxhash64({config.seed}, stream, epoch), full_blocks))"
    spans = (
        skew_join(doc_offsets, quotas.where("quota > 0"), "stream")
        .selectExpr("*", "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch")
        .selectExpr(
            "*",
            f"explode(sequence(before DIV {block_size}, (before + size - 1) DIV {block_size})) AS block",
        )
        .selectExpr(
            "*",
            f"if(block < full_blocks, {permuted}, block) AS turn",
            f"block * {block_size} AS opening",
        )
        .selectExpr(
            "*",
            f"opening + least({block_size}, quota - epoch * source_size - turn * {block_size}) AS closing",
        )
        .selectExpr(
            "number",
            "stream",
            "epoch",
            "epoch * blocks + turn AS draw",
            "greatest(opening - before, 0) AS start",
            "greatest(before - opening, 0) AS lead",
            "least(closing, before + size) - greatest(opening, before) AS length",
        )
    )
    return spans.where("length > 0").join(draws, ["stream", "draw"])


def _words_of(text: Column, spans: Column) -> Column:
    """Extract the words covered by ``spans``, preserving each word's trailing whitespace."""

    def slice_words(words: Column) -> Column:
        return F.flatten(
            F.transform(
                spans, lambda span: F.slice(words, span["start"] + 1, span["length"])
            )
        )

    return F.array_join(
        let(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), slice_words), ""
    )
