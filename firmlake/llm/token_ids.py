"""Encode full texts as token ids, tokenizing each distinct word only once per task."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from firmlake.llm.words import MemoizedStringFunction, lengths_to_offsets
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The tokenizer is fastest on medium-length texts, and uses a lot of memory per input byte in each call.
_SEGMENTS_PER_RUN = 200
_RUNS_PER_CALL = 20


class Encoder:
    """Encodes texts with the ``tokenizers`` library, without adding special tokens, truncating or padding.

    A plain byte-level BPE never merges whitespace with the preceding text, so texts are split at those boundaries
    and each segment's ids are cached. Any other tokenizer falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )
        self._ids_of = MemoizedStringFunction(self._encode_segments)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset followed by the final end offset."""
        if self._token_bytes is None:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = pa.array(encoded, pa.large_list(pa.uint32()))
            first_segments = np.arange(len(texts) + 1)
        else:
            data, bounds = _flatten_texts(texts)
            split_mask = _safe_split_mask(data)
            split_mask[bounds] = True
            offsets = np.flatnonzero(split_mask)
            ids = self._ids_of(_to_string_array(data, offsets))
            first_segments = np.searchsorted(offsets, bounds)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_segments]

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        data, bounds = _flatten_texts(segments)
        # Concatenate segments into runs, but only across boundaries where the tokenizer would split anyway.
        is_run_boundary = ~_safe_split_mask(data)[bounds]
        is_run_boundary[::_SEGMENTS_PER_RUN] = is_run_boundary[-1] = True
        runs = _to_string_array(data, bounds[is_run_boundary]).to_pylist()
        id_arrays = [np.empty(0, np.uint32)]
        for start in range(0, len(runs), _RUNS_PER_CALL):
            encoded = self._tokenizer.encode_batch_fast(
                runs[start : start + _RUNS_PER_CALL], add_special_tokens=False
            )
            id_arrays += (np.array(encoding.ids, np.uint32) for encoding in encoded)
        ids = np.concatenate(id_arrays)
        # Every byte belongs to exactly one token, so token lengths map the ids back to their segments.
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds), ids
        )


def _flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, and each text's start offset followed by the final end offset."""
    bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(
            pa.concat_arrays([texts]).buffers()[2] or b"", np.uint8, bounds[-1]
        ),
        bounds,
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space, a newline or the end of the data follows a visible character."""
    split_mask = np.append((data == ord(" ")) | (data == ord("\n")), True)
    split_mask[1:] &= data > ord(" ")
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    split_mask[2:] &= data[:-1] != 0xC2
    split_mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return split_mask


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    table = np.zeros(max(byte_lengths) + 1, np.int64)
    table[list(byte_lengths)] = list(byte_lengths.values())
    return table
