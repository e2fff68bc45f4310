"""Pack documents into training sequences with first-fit decreasing bin packing.

First fit is sequential, so the pieces are hash-partitioned into groups of bounded size, which are packed
independently. A random group has the same length distribution as the corpus, and wastes about half a sequence more
than global packing would.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.token_ids import Encoder
from firmlake.llm.vocabulary import broadcast_tokenizer
from firmlake.llm.words import lengths_to_offsets, rebatch_texts
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split. Returns one row per piece: ``doc_id``, ``start`` (token offset
    in the document), ``length``, ``doc_tokens``, ``ids`` (little-endian uint32), ``sequence_id`` (unique, not
    consecutive) and ``offset`` (in the sequence, contiguous from 0). Each packing group holds the tokens of about
    ``group_bytes`` of text.

    A null or empty text yields only the end id. Duplicate rows are all packed, and their copies are distributed
    across groups. A null ``doc_id`` stays null. Other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    )
    # Add a fixed per-row overhead, since even a piece with very little text takes up space.
    total_bytes = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(32).cast("long"))
    ).first()[0]
    num_groups = (total_bytes or 0) // group_bytes + 1

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, key_counts = None, Counter()
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_bc.value)
            row_offset = 0
            for text_batch in rebatch_texts([batch["text"]], 4 << 20):
                rows = batch.slice(row_offset, len(text_batch))
                row_offset += len(text_batch)
                yield _split_into_pieces(
                    rows["doc_id"],
                    _rehash_duplicate_keys(rows["lot"], key_counts),
                    *encoder(text_batch),
                    end_id,
                    capacity,
                )

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [("length", "descending"), ("lot", "ascending"), ("start", "ascending")]
        )
        bins, offsets = pack_first_fit(pieces["length"].to_pylist(), capacity)
        sequence_ids = pa.array(np.array(bins, np.int64) * num_groups + key[0].as_py())
        packed = pieces.drop_columns(["lot", "group"]).append_column(
            "sequence_id", sequence_ids
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    piece_schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = texts.mapInArrow(tokenize_and_split, f"{piece_schema}, lot long")
    bucketed = pieces.withColumn(
        "group", F.pmod(F.xxhash64("lot", "start"), F.lit(num_groups))
    )
    return bucketed.groupBy("group").applyInArrow(
        pack_group, f"{piece_schema}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids`` and ``lengths`` (used to build attention masks).

    Sequences are padded to ``capacity``, unless their length is a power of two.
    """
    parts = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths")
    )
    padded = F.rpad(
        "ids", capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count(F.length("ids")) == 1, F.col("ids")).otherwise(padded)
    )


def pack_first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin it fits in. Return the bin indices and the offsets within the bins.

    The bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _rehash_duplicate_keys(shuffle_keys: pa.Array, key_counts: Counter) -> np.ndarray:
    """Salt each repeat of a shuffle key. A task retry produces the same keys regardless of row order."""
    salted_keys = []
    partition_id = TaskContext.get().partitionId()
    for key in shuffle_keys.to_pylist():
        salted_keys.append(
            hash((key, partition_id, key_counts[key])) if key_counts[key] else key
        )
        key_counts[key] += 1
    return np.array(salted_keys, np.int64)


def _split_into_pieces(
    doc_ids: pa.Array,
    shuffle_keys: np.ndarray,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    end_id: int,
    capacity: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
    doc_tokens = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    ) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths * _ID_BYTES)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
            "lot": shuffle_keys[doc_indices],
        }
    )
