"""Text quality filters based on word statistics and length-dependent compression ratio bands.

Prose compresses to a predictable fraction of its size. Text that compresses much more is
repetitive, and text that barely compresses is noise such as encoded binaries. Short texts compress
worse than long ones, so the thresholds depend on length. Fixed-size chunks are checked as well,
because a text that is half noise and half repetition has a normal overall ratio.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from millwright.llm.columns import apply_text_udf, struct_array, expand_struct
from millwright.llm.texts import TextBatch, TokenBatch, byte_class

_SYMBOL_BYTES = byte_class(rb"[#*$%&|<>]")
_NON_NEWLINE_BYTES = byte_class(rb"[^\n]")
_WORD_CHAR_START_BYTES = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")


@dataclass(frozen=True)
class CompressionBands:
    """Acceptable zstandard compression ratios by text length.

    ``limits`` holds (length in bytes, min ratio, max ratio), where a ratio is compressed size over
    original size. Limits are interpolated between lengths and constant beyond the last one. Input
    shorter than the first length is mostly frame overhead and always passes. A text fails if it is
    outside its band, or if out-of-band chunks make up more than ``max_bad_share`` of its bytes.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.45, 1.30),
        (256, 0.35, 0.95),
        (1_024, 0.28, 0.76),
        (4_096, 0.22, 0.70),
        (16_384, 0.18, 0.66),
        (262_144, 0.14, 0.62),
    )
    chunk_bytes: int = 2_048
    max_bad_share: float = 0.3
    level: int = 3

    def side(self, lengths: np.ndarray, compressed_sizes: np.ndarray) -> np.ndarray:
        """Classify each compression ratio as below (-1), inside (0) or above (1) its band."""
        knots, min_ratios, max_ratios = np.array(self.limits).T
        log_lengths = np.log(np.maximum(lengths, 1))
        log_knots = np.log(knots)
        above = compressed_sizes > lengths * np.interp(
            log_lengths, log_knots, max_ratios
        )
        below = compressed_sizes < lengths * np.interp(
            log_lengths, log_knots, min_ratios
        )
        return np.where(lengths < knots[0], 0, above.astype(int) - below)


def assess_quality(
    docs: DataFrame,
    text: str = "text",
    bands: CompressionBands = CompressionBands(),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    repeat_window: int = 8,
) -> DataFrame:
    """Add quality statistics and a keep flag for each text, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. The new columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an n-gram of ``repeat_window`` words that occurs at
      least twice;
    - ``compression_ratio`` (null for an empty text), ``bad_chunk_share`` and ``band``, which is
      ``ok``, ``repetitive``, ``incompressible`` or ``bad_chunks``;
    - ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` repeated words;
    - ``kept``: the base rules pass and the band is ``ok``.

    Rows are evaluated independently, so duplicate rows get identical results. A null or empty text
    has counts of 0 and fails the base rules. A value exactly at a threshold passes. Lines and
    n-grams are compared by 64-bit hashes.
    """
    stats_schema = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, compression_ratio double, bad_chunk_share double, band string"""
    with_stats = expand_struct(
        docs,
        apply_text_udf(
            partial(_compute_text_stats, bands, repeat_window), stats_schema, text
        ),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_stats.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("band") == "ok")}
    )


def _compute_text_stats(
    bands: CompressionBands, repeat_window: int, texts: TextBatch
) -> pa.Array:
    words = texts.split()
    return struct_array(
        n_words=words.counts,
        word_chars=segment_sums(texts.matches(_WORD_CHAR_START_BYTES), texts.bounds),
        n_symbols=segment_sums(texts.matches(_SYMBOL_BYTES), texts.bounds),
        n_dup_lines=_measure_line_repetition(texts.split(_NON_NEWLINE_BYTES), words),
        n_repeat_words=_measure_ngram_repetition(words, repeat_window),
        **_compute_compression_stats(texts, bands),
    )


def _salt_hashes_by_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return hashes + text_idx.view(np.uint64) * GOLDEN_GAMMA


def _measure_line_repetition(lines: TokenBatch, words: TokenBatch) -> np.ndarray:
    line_mask = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    _, first_idx = np.unique(
        _salt_hashes_by_text(lines.hashes, lines.owners), return_index=True
    )
    line_mask[first_idx] = False
    return segment_sums(line_mask, lines.bounds)


def _measure_ngram_repetition(words: TokenBatch, ngram_size: int) -> np.ndarray:
    starts, hashes = words.windows(ngram_size)
    keys = _salt_hashes_by_text(hashes, words.owners[starts])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.starts), bool)
    covered[starts[counts[inverse] > 1, None] + np.arange(ngram_size)] = True
    return segment_sums(covered, words.bounds)


def _compute_compression_stats(
    texts: TextBatch, bands: CompressionBands
) -> dict[str, pa.Array]:
    compress = zstandard.ZstdCompressor(bands.level, write_content_size=False).compress

    def get_compressed_sizes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = zip(starts.tolist(), ends.tolist())
        return np.array(
            [len(compress(texts.data[start:end])) for start, end in spans], np.int64
        )

    lengths = np.diff(texts.bounds)
    compressed_sizes = get_compressed_sizes(texts.bounds[:-1], texts.bounds[1:])
    band_side = bands.side(lengths, compressed_sizes)

    n_chunks = -(-lengths // bands.chunk_bytes)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(n_chunks))
    starts = texts.bounds[text_idx] + concat_ranges(0, n_chunks) * bands.chunk_bytes
    ends = np.minimum(starts + bands.chunk_bytes, texts.bounds[text_idx + 1])
    is_bad_chunk = bands.side(ends - starts, get_compressed_sizes(starts, ends)) != 0
    bad_share = segment_sums(
        (ends - starts) * is_bad_chunk, lengths_to_offsets(n_chunks)
    ) / np.maximum(lengths, 1)

    failure_masks = [band_side < 0, band_side > 0, bad_share > bands.max_bad_share]
    return {
        "compression_ratio": pa.array(
            compressed_sizes / np.maximum(lengths, 1), mask=lengths == 0
        ),
        "bad_chunk_share": pa.array(bad_share),
        "band": pa.array(
            np.select(
                failure_masks, ["repetitive", "incompressible", "bad_chunks"], "ok"
            )
        ),
    }
