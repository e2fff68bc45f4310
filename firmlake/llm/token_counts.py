"""Count tokens with vectorized byte-pair encoding (BPE).

BPE repeatedly merges a word's lowest-ranked pair until none is left. Here the pre-tokens of a whole batch are
concatenated into one array, and each iteration merges the lowest-ranked pair of every pre-token. The number of
Python iterations therefore scales with the longest word rather than the amount of text.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.llm.vocabulary import broadcast_tokenizer
from firmlake.llm.words import (
    MemoizedStringFunction,
    lengths_to_offsets,
    split_words,
    rebatch_texts,
)
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``. Requires no shuffle.

    The file must define a ``tokenizers`` byte-level BPE that drops whitespace; other tokenizers are rejected.
    No BOS or EOS tokens are added, and a special token's string inside a text counts as one token. Null and
    empty texts have zero tokens. Every row is counted, including duplicates; an existing ``n_tokens`` is replaced.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _validate_tokenizer(tokenizer_bc.value)

    @F.arrow_udf("long")
    def count_text_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_word_tokens = MemoizedStringFunction(WordTokenCounter(tokenizer_bc.value))
        for texts in rebatch_texts(batches, 4 << 20):
            words, doc_indices = split_words(texts)
            yield pa.array(
                np.bincount(
                    doc_indices, count_word_tokens(words).to_numpy(), len(texts)
                ).astype(np.int64)
            )

    # Mark the UDF nondeterministic so that predicate pushdown doesn't evaluate it twice.
    return docs.withColumn("n_tokens", count_text_tokens.asNondeterministic()("text"))


class MergeTable:
    """Array-backed lookup table of BPE merges. ``merges`` lists token pairs in rank order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self._width = max(vocabulary.values()) + 1
        pairs = np.array(
            [
                vocabulary[left] * self._width + vocabulary[right]
                for left, right in merges
            ],
            np.int64,
        )
        order = np.argsort(pairs)
        # Append a sentinel greater than all pairs to keep binary search results in bounds.
        self._pairs = np.append(pairs[order], self._width**2)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._products = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's symbol count after all merges. Sequences are concatenated and must be non-empty."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        symbols, ranks = symbols.copy(), self._ranks_at(
            symbols, np.arange(len(symbols))
        )
        while len(active):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_indices] = self._products[ranks[merge_indices]]
            keep_mask[merge_indices + 1], ranks[merge_indices] = False, -1
            counts[active] = lengths - np.diff(np.searchsorted(merge_indices, bounds))

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            lengths = counts[active]
            new_symbol_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate([new_symbol_indices - 1, new_symbol_indices])
            ranks[stale_indices] = self._ranks_at(symbols, stale_indices)
        return counts

    def _ranks_at(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        pairs = symbols[indices].astype(np.int64) * self._width + symbols.take(
            indices + 1, mode="clip"
        )
        table_indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[table_indices] == pairs, self._ranks[table_indices], _NO_MERGE
        )


class WordTokenCounter:
    """Counts tokens per word, using the tokenizer's own normalizer and pre-tokenizer so Unicode handling matches."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._table = MergeTable(vocabulary, merges)

        alphabet = [token for token in vocabulary if len(token) == 1]
        self._inner, self._final = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )

        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def __call__(self, words: pa.Array) -> pa.Array:
        pre_tokens = []
        word_indices = []
        special_counts = []
        for word_index, word in enumerate(words.to_pylist()):
            parts = self._special.split(word)
            special_counts.append(len(parts) - 1)
            for part in parts:
                for pre_token, _ in self._split(self._normalize(part)):
                    pre_tokens.append(pre_token)
                    word_indices.append(word_index)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self._inner[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        bpe_counts = np.bincount(
            np.array(word_indices, np.int64),
            self._table.surviving(symbols, lengths),
            len(words),
        )
        return pa.array((bpe_counts + special_counts).astype(np.int64))


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs such as ``aaaa``."""
    is_run_start = np.diff(indices, prepend=-2) != 1
    return indices[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _validate_tokenizer(tokenizer_json: str) -> None:
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = config["model"]
    is_plain = not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
    drops_whitespace = not tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids
    if not (model["type"] == "BPE" and is_plain and is_byte_level and drops_whitespace):
        raise ValueError(
            "Tokens are counted word by word, which takes a byte-level BPE that drops white space."
        )
