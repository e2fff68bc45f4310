"""Quality filtering based on compression ratio bands.

Prose has a predictable compression ratio. Text that compresses far better is repetitive; text that barely
compresses is encoded data or noise. Short texts compress less, so the accepted band depends on length. Fixed-size
chunks are checked too, because a repetitive part and a noisy part can average out to a normal ratio.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import unpack_rows
from firmlake.llm.words import splitmix64, split_words, rebatch_texts, window_hashes
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

_ASCII = bytes(range(128))
_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "compression_ratio": "double",
    "band_verdict": "string",
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` holds (bytes, min ratio, max ratio); limits are interpolated on log size.

    The maximum ratios are just above those of ASCII prose. Larger alphabets compress less, so the maximum rises by up
    to ``non_ascii_allowance``, reached when a quarter of the bytes are non-ASCII. Random letters and digits are
    rejected from about 200 bytes, and random lowercase words from 2 KB; shorter samples compress like prose.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = (
        (16, 0.40, 2.00),
        (128, 0.32, 1.08),
        (192, 0.308, 0.92),
        (256, 0.30, 0.87),
        (512, 0.28, 0.77),
        (1024, 0.25, 0.66),
        (2048, 0.22, 0.585),
        (4096, 0.20, 0.55),
        (16384, 0.16, 0.53),
        (65536, 0.12, 0.52),
    )
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3
    non_ascii_allowance: float = 0.15

    def limits(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable compression ratios for the given text sizes."""
        band_sizes, min_ratios, max_ratios = zip(*self.bands)
        return tuple(
            np.interp(np.log(sizes), np.log(band_sizes), ratios)
            for ratios in (min_ratios, max_ratios)
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each full ``text``. Requires no shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in five-word windows that occur more than once, including the first occurrence.
    - ``compression_ratio`` (null for empty text) and ``band_verdict``: ``ok``, ``repetitive``, ``incompressible``,
      or ``patchy`` if the full text is within its band but too many chunks are outside theirs.
    - ``base_failed``: too few words, or too many repeated words. ``kept``: passes both the base and band checks.

    A null text is treated as empty and fails the minimum word count. Rows are evaluated independently, so duplicates
    get the same result. Other columns pass through, null or not, unless an output column has the same name.
    """

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items()))
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        for texts in rebatch_texts(batches):
            encoded = texts.cast(pa.large_binary()).to_pylist()
            metrics = (
                _compute_word_metrics(texts)
                | _compute_byte_metrics(encoded)
                | _compute_compression_metrics(encoded, compressor, rules)
            )
            yield pa.StructArray.from_arrays(
                [metrics[name] for name in _METRIC_TYPES], list(_METRIC_TYPES)
            )

    # Mark the UDF nondeterministic so that predicate pushdown doesn't evaluate it twice.
    metrics_df = docs.select(
        F.struct("*").alias("row"),
        compute_metrics.asNondeterministic()("text").alias("measures"),
    )
    columns = {name: F.col("measures")[name] for name in _METRIC_TYPES}
    n_words = columns["n_words"]
    n_repeat_words = columns["n_repeat_words"]
    failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return unpack_rows(
        metrics_df,
        **columns,
        base_failed=failed,
        kept=~failed & (columns["band_verdict"] == "ok"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only their original columns."""
    return (
        evaluate_quality(docs.select("text", F.struct("*").alias("doc")), rules)
        .where("kept")
        .select("doc.*")
    )


def _compute_word_metrics(texts: pa.Array) -> dict:
    words, doc_indices = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    hashes, is_full_window = window_hashes(
        splitmix64(~word_ids), doc_indices, REPEAT_WINDOW_WORDS
    )
    starts = np.flatnonzero(is_full_window)
    doc_window_keys = hashes[starts] + doc_indices[starts].astype(np.uint64)
    _, inverse, counts = np.unique(
        doc_window_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW_WORDS)] = (
        True
    )
    return {
        "n_words": np.bincount(doc_indices, minlength=len(texts)),
        "word_chars": np.bincount(
            doc_indices, pc.utf8_length(words).to_numpy(), len(texts)
        ).astype(np.int64),
        "n_repeat_words": np.bincount(doc_indices[is_repeated], minlength=len(texts)),
    }


def _compute_byte_metrics(texts: list[bytes]) -> dict:
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _compute_compression_metrics(
    texts: list[bytes], compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> dict:
    size = rules.chunk_bytes
    chunk_min, chunk_max = rules.limits(size)

    def classify_text(
        text: bytes, ratio: float | None, min_ratio: float, max_ratio: float
    ) -> str:
        non_ascii_fraction = (
            0 if text.isascii() else len(text.translate(None, _ASCII)) / len(text)
        )
        allowance = rules.non_ascii_allowance * min(1, 4 * non_ascii_fraction)
        if text and not min_ratio <= ratio <= max_ratio + allowance:
            return "repetitive" if ratio < min_ratio else "incompressible"
        if len(text) <= size:
            return "ok"
        # The last chunk overlaps the previous one so that all chunks have the same length.
        starts = [min(start, len(text) - size) for start in range(0, len(text), size)]
        chunk_ratios = (
            len(compressor.compress(text[start : start + size])) / size
            for start in starts
        )
        num_outliers = sum(
            not chunk_min <= chunk_ratio <= chunk_max + allowance
            for chunk_ratio in chunk_ratios
        )
        return (
            "patchy" if num_outliers > rules.max_odd_chunk_share * len(starts) else "ok"
        )

    ratios = [
        len(compressor.compress(text)) / len(text) if text else None for text in texts
    ]
    limits = rules.limits(np.array([len(text) or 1 for text in texts]))
    return {
        "compression_ratio": pa.array(ratios, pa.float64()),
        "band_verdict": list(map(classify_text, texts, ratios, *limits)),
    }
