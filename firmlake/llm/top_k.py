"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

Vector dimensions are split into m shards, so a score is the sum of m partial scores, one per shard.

1. Each shard proposes its top k rows. The k-th highest full score among them is the cutoff, a lower bound on results.
2. A row that reaches the cutoff scores at least cutoff / m in some shard. The cutoff is sent to all shards, which
   return the entries at or above that threshold.
3. Rows whose upper bound is below the cutoff are pruned, and the missing partial scores are computed for the rest.

All work runs in tiles of one query block by one row block, so neither input has to fit in memory.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.llm.frames import run_with_scratch_cleanup, store, store_with_metrics
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_INT64_MAX = 2**63 - 1
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchConfig:
    """``lists`` is the number of shards. A tile holds about ``block_queries`` queries and ``block_rows`` rows."""

    k: int = 5
    lists: int = 2
    block_rows: int = 8192
    block_queries: int = 8192


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``embedding`` with only finite values."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", quantized.alias("vector"))


def find_top_k_matches(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` corpus rows with the highest inner product for each query, excluding the query's own id.

    Both inputs have a ``vec_id`` and an integer ``vector``. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``; ties are broken by the lowest ``vec_id``.

    Null ids, null vectors and vectors containing nulls are dropped. Duplicate ids are deduplicated by keeping the
    greatest vector. Shorter vectors are zero-padded. Partial scores are clamped to their shard's fraction of the
    64-bit range. Other columns are ignored.
    """

    def run_search() -> DataFrame:
        query_df, num_query_blocks = _assign_blocks(
            queries, "query_block", config.block_queries
        )
        corpus_df, num_row_blocks = _assign_blocks(
            corpus, "row_block", config.block_rows
        )
        corpus_df = corpus_df.withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
        )
        all_row_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_row_blocks - 1)))
        query_df = query_df.withColumnRenamed("vec_id", "query_id")

        def map_tiles(
            df: DataFrame, schema: str, phase: Callable[[Tile], Iterator[tuple]]
        ) -> DataFrame:
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

            def process_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
                batches = (
                    phase(Tile(tile_queries, tile_rows, config))
                    if len(tile_queries) and len(tile_rows)
                    else ()
                )
                return pa.Table.from_batches(
                    [pa.record_batch(list(batch), arrow_schema) for batch in batches],
                    arrow_schema,
                )

            tile_keys = "query_block", "row_block"
            return (
                df.groupBy(*tile_keys)
                .cogroup(corpus_df.groupBy(*tile_keys))
                .applyInArrow(process_tile, schema)
            )

        score_schema = "query_id long, vec_id long, score long"
        candidates = map_tiles(
            query_df.withColumn("row_block", all_row_blocks),
            score_schema,
            Tile.nominees,
        )
        # Fewer than k candidates means that every row is a candidate, so the last one sets the cutoff.
        cutoffs = _rank_top_k(candidates, config.k).groupBy("query_id")
        cutoffs = cutoffs.agg(
            F.min("score").alias("cutoff"),
            F.max_by("vec_id", "rank").alias("cutoff_id"),
        )
        query_df = store(query_df.join(cutoffs, "query_id"))

        entry_schema = "query_id long, row_block int, vec_ids array<long>, shares array<long>, partials array<long>"
        entries = map_tiles(
            query_df.withColumn("row_block", all_row_blocks), entry_schema, Tile.entries
        )
        exact_scores = map_tiles(
            query_df.join(store(entries), "query_id"), score_schema, Tile.resolved
        )
        return _rank_top_k(exact_scores, config.k).select(
            "query_id", "rank", "vec_id", "score"
        )

    return run_with_scratch_cleanup(corpus.sparkSession, run_search)


class Tile:
    """A query block paired with a block of corpus rows. Each phase yields a tuple of columns per query batch."""

    def __init__(self, queries: pa.Table, corpus: pa.Table, config: SearchConfig):
        corpus, self._queries, self._k, self._lists = (
            corpus.sort_by("vec_id"),
            queries,
            config.k,
            config.lists,
        )
        dim = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, corpus)
            ),
        )
        query_matrix = _to_matrix(queries["vector"], dim)
        corpus_matrix = _to_matrix(corpus["vector"], dim)
        # Ties go to the lowest id, so only the first k + 1 duplicates of a vector matter (one may be the query itself).
        is_eligible = _count_prior_duplicates(corpus_matrix) <= config.k
        self._query_ids = queries["query_id"].to_numpy()
        self._ids = corpus["vec_id"].to_numpy()[is_eligible]

        # Floating-point products are fast, and exact below 2 ** 53. Otherwise, fall back to Python integers.
        score_bound = dim * math.prod(
            np.abs(matrix.astype(float)).max()
            for matrix in (query_matrix, corpus_matrix)
        )
        dtype = np.float64 if score_bound < 2**53 else object
        self._asking = [
            query_matrix[:, shard :: config.lists].astype(dtype)
            for shard in range(config.lists)
        ]
        self._offered = [
            corpus_matrix[is_eligible, shard :: config.lists].astype(dtype)
            for shard in range(config.lists)
        ]

    def nominees(self) -> Iterator[tuple]:
        """Phase 1: yield the highest full scores among the rows that are in the top k of any shard."""
        for batch_idx, partials, not_self in self._partial_lists():
            is_candidate = np.zeros(not_self.shape, bool)
            for partial in partials:
                order = np.argpartition(
                    np.where(not_self, partial, -_INT64_MAX - 1),
                    -min(self._k, len(self._ids)),
                )
                np.put_along_axis(is_candidate, order[:, -self._k :], True, axis=1)
            query_idx, row_idx = np.nonzero(is_candidate & not_self)
            yield self._best(
                batch_idx[query_idx],
                row_idx,
                partials[:, query_idx, row_idx].sum(axis=0),
            )

    def entries(self) -> Iterator[tuple]:
        """Phase 2: for each query, yield the entries from all shards that reach the threshold."""
        cutoffs, cutoff_ids = (
            self._queries[name].to_numpy()[:, None] for name in ("cutoff", "cutoff_id")
        )
        for batch_idx, partials, not_self in self._partial_lists():
            # A row that only ties with the cutoff qualifies if its id is at most the cutoff id.
            threshold, remainder = np.divmod(cutoffs[batch_idx], self._lists)
            may_tie = (remainder == 0) & (self._ids <= cutoff_ids[batch_idx])
            query_idx, row_idx, shard = np.nonzero(
                ((partials > threshold - may_tie) & not_self).transpose(1, 2, 0)
            )
            matched_queries, starts = np.unique(query_idx, return_index=True)
            offsets = pa.array(np.append(starts, len(query_idx)), pa.int32())
            entry_columns = (
                self._ids[row_idx],
                shard,
                partials[shard, query_idx, row_idx],
            )
            keys = (
                self._queries[name].to_numpy()[batch_idx[matched_queries]]
                for name in ("query_id", "row_block")
            )
            yield *keys, *(
                pa.ListArray.from_arrays(offsets, values) for values in entry_columns
            )

    def resolved(self) -> Iterator[tuple]:
        """Phase 3: yield the exact scores of the top rows among the phase 2 entries."""
        cutoffs = self._queries["cutoff"].to_numpy()
        for start in range(0, len(cutoffs), _QUERY_BATCH_SIZE):
            batch = self._queries.slice(start, _QUERY_BATCH_SIZE)
            ids, shards, known = (
                pc.list_flatten(batch[name]).to_numpy()
                for name in ("vec_ids", "shares", "partials")
            )
            parent_idx = start + pc.list_parent_indices(batch["vec_ids"]).to_numpy()
            pairs, pair_idx = np.unique(
                parent_idx * len(self._ids) + np.searchsorted(self._ids, ids),
                return_inverse=True,
            )
            query_idx, row_idx = np.divmod(pairs, len(self._ids))

            # The threshold is an upper bound on any partial score that a shard didn't report.
            partials = np.tile(cutoffs[query_idx] // self._lists, (self._lists, 1))
            is_missing = np.ones(partials.shape, bool)
            partials[shards, pair_idx], is_missing[shards, pair_idx] = known, False
            is_candidate = partials.sum(axis=0) >= cutoffs[query_idx]
            for shard, to_score in enumerate(is_missing & is_candidate):
                products = (
                    self._asking[shard][query_idx[to_score]]
                    * self._offered[shard][row_idx[to_score]]
                )
                partials[shard, to_score] = self._whole(products.sum(axis=1))
            yield self._best(
                query_idx[is_candidate],
                row_idx[is_candidate],
                partials[:, is_candidate].sum(axis=0),
            )

    def _partial_lists(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's query indices, (shard, query, row) partial scores, and a mask excluding self-matches."""
        for start in range(0, len(self._query_ids), _QUERY_BATCH_SIZE):
            batch_idx = np.arange(
                start, min(start + _QUERY_BATCH_SIZE, len(self._query_ids))
            )
            partials = np.empty((self._lists, len(batch_idx), len(self._ids)), np.int64)
            for shard in range(self._lists):
                partials[shard] = self._whole(
                    self._asking[shard][batch_idx] @ self._offered[shard].T
                )
            yield batch_idx, partials, self._query_ids[batch_idx, None] != self._ids

    def _whole(self, partials: np.ndarray) -> np.ndarray:
        limit = _INT64_MAX // self._lists
        return (
            np.clip(partials, -limit, limit) if partials.dtype == object else partials
        )

    def _best(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> tuple:
        order = np.lexsort((row_idx, -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self._k
        ]
        return (
            self._query_ids[query_idx[top_k]],
            self._ids[row_idx[top_k]],
            scores[top_k],
        )


def _assign_blocks(
    vectors: DataFrame, block_column: str, block_size: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a block id in ``block_column``, and the number of blocks."""
    valid = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    valid = valid.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduped, count = store_with_metrics(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector")), "count(*)"
    )
    num_blocks = max(1, math.ceil(count / block_size))
    return (
        deduped.withColumn(
            block_column, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Return the number of identical rows that precede each row."""
    _, group_ids = np.unique(
        matrix.view(f"V{matrix.strides[0]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    counts = np.empty(len(group_ids), np.int64)
    counts[order] = np.arange(len(group_ids)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return counts
