"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends at each local minimum. These cut points depend only
on nearby bytes, so a passage splits into the same chunks wherever it appears, and an insertion affects only adjacent
chunks. Chunks are matched by digest across the corpus, and long runs of duplicate chunks are removed.
Fifty-word windows that contain no such run, which is common with short words, are matched by their own digest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import (
    document_key,
    pack_keyed_rows,
    run_with_scratch_cleanup,
    store,
    unpack_rows,
)
from firmlake.llm.words import splitmix64, rebatch_texts
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The hash is shifted by two bits per byte, so its 32 bits depend on the last sixteen bytes.
GEAR = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
GEAR_SHIFT = 2

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_SPANS = "array<struct<start int, end int>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking and passage matching.

    A cut point has the minimum hash within ``radius`` bytes. Chunks average twice that size and are capped at about
    ``max_bytes``. A run of duplicate chunks must span at least ``min_run_bytes``. About sixty bytes of a passage fall
    in its boundary chunks and may not be removed. A duplicate passage of ``passage_words`` words is always detected,
    regardless of word length, while stock phrases and headings are preserved.
    """

    radius: int = 16
    max_bytes: int = 256
    min_run_bytes: int = 128
    passage_words: int = 50


def dedup_substrings(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages from each ``text`` that occur earlier in it or in a document with a lower ``doc_id``.

    Adds ``removed_spans`` (``start`` and ``end`` as UTF-8 byte offsets in the original), ``removed_bytes``, and
    ``repeated_bytes``, which also counts retained first occurrences. Spans align to character boundaries.
    Chunks and word windows are identified by 64-bit digests.

    Null and empty texts are unchanged, and null ids sort last. Every row is returned. Rows with the same id and text
    count as one document, and rows that share an id are not deduplicated against each other. Other columns pass
    through, unless an output column has the same name.
    """
    spans = run_with_scratch_cleanup(
        docs.sparkSession, lambda: _find_repeated_spans(docs, config)
    )
    docs_with_spans = pack_keyed_rows(docs).join(spans, "key", "left")
    # The ranges to keep, from the end of each removed span to the start of the next.
    gaps = "arrays_zip(array_prepend(removed.end, 0), array_append(removed.start, length(data)))"
    dedup_expr = f"array_join(transform({gaps}, gap -> string(substring(data, gap.`0` + 1, gap.`1` - gap.`0`))), '')"
    return unpack_rows(
        docs_with_spans,
        text=F.expr(
            f"if(size(removed) > 0, transform(array(binary(row.text)), data -> {dedup_expr})[0], row.text)"
        ),
        removed_spans=F.coalesce("removed", F.array()),
        removed_bytes=F.expr(
            "coalesce(aggregate(removed, 0L, (total, span) -> total + span.end - span.start), 0)"
        ),
        repeated_bytes=F.coalesce("repeated_bytes", F.lit(0)),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``(hash << GEAR_SHIFT) + GEAR[byte]`` at each byte by doubling the window four times."""
    hashes, width = GEAR[data], 1
    while width * GEAR_SHIFT < 32:
        hashes[width:] += hashes[:-width] << np.uint32(width * GEAR_SHIFT)
        width *= 2
    return hashes


def chunk_bounds(text: bytes, config: ChunkingConfig = ChunkingConfig()) -> np.ndarray:
    """Return the start offset of each chunk of a UTF-8 text, followed by the text's length."""
    data = np.frombuffer(text, np.uint8)
    return _cuts_to_bounds(
        data, _find_content_defined_cuts(data, config.radius), config
    )


def word_windows(
    text: bytes, config: ChunkingConfig = ChunkingConfig()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the windows of ``passage_words`` words that chunk matching could miss."""
    data = np.frombuffer(text, np.uint8)
    return _select_word_windows(
        data, _find_content_defined_cuts(data, config.radius), config
    )


def _find_content_defined_cuts(data: np.ndarray, radius: int) -> np.ndarray:
    hashes = gear_hashes(data)
    padding = np.zeros(radius, np.uint32)
    rolling_min = np.concatenate([padding, hashes, padding])
    width = 1
    while width < radius:
        step = min(width, radius - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return (
        np.flatnonzero(
            (hashes < rolling_min[: len(data)]) & (hashes <= rolling_min[radius + 1 :])
        )
        + 1
    )


def _cuts_to_bounds(
    data: np.ndarray, cuts: np.ndarray, config: ChunkingConfig
) -> np.ndarray:
    bounds = np.concatenate([[0], cuts, [len(data)]])
    if len(oversized := np.flatnonzero(np.diff(bounds) > config.max_bytes)):
        forced_cuts = (
            np.arange(bounds[index], bounds[index + 1], config.max_bytes)
            for index in oversized
        )
        cuts = np.concatenate([cuts, *forced_cuts])
    return np.unique(
        np.concatenate([[0], _align_to_utf8_boundaries(data, cuts), [len(data)]])
    )


def _align_to_utf8_boundaries(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    while (is_continuation_byte := (data[cuts] >> 6 == 2) & (cuts > 0)).any():
        cuts = cuts - is_continuation_byte
    return cuts


def _select_word_windows(
    data: np.ndarray, cuts: np.ndarray, config: ChunkingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the word windows that aren't guaranteed to contain a long enough run of chunks.

    Only cut points determined by a window's own bytes are used, so all its copies get the same result.
    """
    word_bounds = np.flatnonzero(
        np.diff(_IS_WORD_BYTE[data], prepend=False, append=False)
    )
    ends = word_bounds[2 * config.passage_words - 1 :: 2]
    starts = word_bounds[::2][: len(ends)]
    if not len(cuts):
        return starts, ends
    first_cut = np.searchsorted(cuts, starts + config.radius + 32 // GEAR_SHIFT)
    last_cut = np.searchsorted(cuts, ends - config.radius, side="right") - 1
    aligned = _align_to_utf8_boundaries(data, cuts)
    needs_digest = (
        aligned.take(last_cut, mode="clip") - aligned.take(first_cut, mode="clip")
        < config.min_run_bytes
    )
    return starts[needs_digest], ends[needs_digest]


def _find_repeated_spans(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the ``key``, ``repeated_bytes`` and ``removed`` spans of each document with duplicate passages."""

    @F.arrow_udf(
        "starts array<int>, sizes array<int>, digests array<long>, again array<boolean>, whole array<boolean>"
    )
    def chunk_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            columns = zip(
                *(
                    _fingerprint_chunks(text, config)
                    for text in texts.cast(pa.large_binary()).to_pylist()
                )
            )
            dtypes = pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_()
            arrays = [
                pa.array(column, pa.list_(dtype))
                for column, dtype in zip(columns, dtypes)
            ]
            yield pa.StructArray.from_arrays(
                arrays, ["starts", "sizes", "digests", "again", "whole"]
            )

    @F.arrow_udf(f"repeated_bytes long, removed {_SPANS}")
    def merge_hits(hits: pa.Array) -> pa.Array:
        *fields, is_duplicate = (
            field.to_numpy(zero_copy_only=False) for field in hits.flatten().flatten()
        )
        fields = hits.value_parent_indices().to_numpy(), *fields
        doc_indices, starts, ends = _build_passage_spans(*fields, config.min_run_bytes)
        repeated_bytes = np.bincount(doc_indices, ends - starts, len(hits)).astype(
            np.int64
        )
        doc_indices, *bounds = _build_passage_spans(
            *(field[is_duplicate] for field in fields), config.min_run_bytes
        )
        offsets = pa.array(
            np.searchsorted(doc_indices, np.arange(len(hits) + 1)), pa.int32()
        )
        removed = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(bounds, ["start", "end"]), _SPANS_TYPE
        )
        return pa.StructArray.from_arrays(
            [repeated_bytes, removed], ["repeated_bytes", "removed"]
        )

    chunked = docs.select(
        document_key(), chunk_texts("text").alias("chunks")
    ).dropDuplicates(["key"])
    chunked = store(
        chunked.select(
            "key", "chunks.*", F.monotonically_increasing_id().alias("number")
        )
    )
    chunks = chunked.selectExpr(
        "number",
        f"coalesce(key.doc_id, {_MAX_DOC_ID}) AS holder",
        "inline(arrays_zip(digests, again, whole, starts, sizes)) AS (digest, again, whole, start, size)",
    )
    digest_counts = chunks.groupBy("digest").agg(
        F.min("holder").alias("first_holder"), F.count("*").alias("count")
    )
    hits = chunks.join(
        store(digest_counts.where("count > 1").drop("count")), "digest"
    ).groupBy("number")
    hits = hits.agg(
        F.expr(
            "collect_list(struct(start, start + size, whole, again OR holder > first_holder)) AS hits"
        )
    )
    # Mark the UDF nondeterministic so that predicate pushdown doesn't evaluate it twice.
    runs = hits.select(
        "number", merge_hits.asNondeterministic()("hits").alias("runs")
    ).where("runs.repeated_bytes > 0")
    return runs.join(chunked.select("number", "key"), "number").select("key", "runs.*")


def _fingerprint_chunks(text: bytes, config: ChunkingConfig) -> tuple[np.ndarray, ...]:
    """Fingerprint the chunks and word windows of a text.

    Returns the start, size and digest of each, whether it occurred earlier in the text, and whether it is a window.
    """
    data = np.frombuffer(text, np.uint8)
    cuts = _find_content_defined_cuts(data, config.radius)
    bounds, (window_starts, window_ends) = _cuts_to_bounds(
        data, cuts, config
    ), _select_word_windows(data, cuts, config)
    starts = np.concatenate([bounds[:-1], window_starts])
    ends = np.concatenate([bounds[1:], window_ends])
    is_window = np.arange(len(starts)) >= len(bounds) - 1
    segments = (text[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    # Flip a bit in window digests so that a window never matches a chunk, even one with identical bytes.
    digests = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, segments), np.uint64, len(starts))
        ^ is_window
    )
    _, first_indices, inverse = np.unique(
        digests, return_index=True, return_inverse=True
    )
    seen_before = starts >= ends[first_indices[inverse]]
    return (
        starts.astype(np.int32),
        (ends - starts).astype(np.int32),
        digests.view(np.int64),
        seen_before,
        is_window,
    )


def _build_passage_spans(
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_window: np.ndarray,
    min_run_bytes: int,
) -> tuple[np.ndarray, ...]:
    """Merge long runs of chunks and all word windows into spans. Return each span's document index, start and end."""
    # Put the document index in the high 32 bits so that spans from different documents never merge.
    starts, ends = (
        (doc_indices.astype(np.int64) << 32) + offsets for offsets in (starts, ends)
    )
    span_starts, span_ends = _merge_spans(starts[~is_window], ends[~is_window])
    is_long = span_ends - span_starts >= min_run_bytes
    span_starts, span_ends = _merge_spans(
        np.append(span_starts[is_long], starts[is_window]),
        np.append(span_ends[is_long], ends[is_window]),
    )
    return span_starts >> 32, span_starts.astype(np.int32), span_ends.astype(np.int32)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]
