"""Vectorized text processing on flat arrays, for use inside tasks. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def rebatch_texts(
    batches: Iterable[pa.Array], batch_bytes: int = 1 << 20
) -> Iterator[pa.Array]:
    """Split texts into batches of about ``batch_bytes`` to keep working arrays small. Nulls become empty strings."""
    for batch in filter(len, batches):
        texts = batch.fill_null("")
        batch_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // batch_bytes
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        ):
            yield texts[start:end]
    # Python workers outlive their tasks, so release unused memory that other workers may need.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(
    hashes: np.ndarray, text_idx: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram starting at each word, truncated at its text's end. Also return a mask of complete n-grams."""
    ngram_hashes = splitmix64(hashes)
    is_complete = np.ones(len(hashes), bool)
    for offset in range(1, window_size):
        is_same_text = text_idx[offset:] == text_idx[:-offset]
        np.copyto(
            ngram_hashes[:-offset],
            splitmix64(ngram_hashes[:-offset] + hashes[offset:]),
            where=is_same_text,
        )
        is_complete[:-offset], is_complete[-offset:] = is_same_text, False
    return ngram_hashes, is_complete


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class MemoizedStringFunction:
    """Memoize an expensive vectorized string function so that each distinct string is computed once.

    Most words in a text are cache hits. The cache resets when it exceeds ``capacity`` strings, which only costs time.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._known = self._results = None

    def __call__(self, strings: pa.Array) -> pa.Array:
        if (
            self._known is None
            or len(self._known) > self._capacity
            or self._known.nbytes > 32 * self._capacity
        ):
            self._known, self._results = strings[:0], self._compute(strings[:0])
        num_cached = len(self._known)
        # Dictionary encoding orders values by first appearance, so cached strings keep their indices.
        encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        self._known = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._compute(self._known[num_cached:])]
        )
        return self._results.take(encoded.indices[num_cached:])
