"""Text batches stored as flat arrays for vectorised tokenisation and hashing within a task."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_WHITESPACE_BYTES = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            values[int(bounds[0]) : int(bounds[-1])].to_pybytes(), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]]

    @property
    def codes(self) -> np.ndarray:
        """The batch's bytes as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> TextBatch:
        """Return a copy with A-Z lowercased; other characters and all offsets are unchanged."""
        return TextBatch(self.data.lower(), self.bounds)

    def matches(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def split(self, byte_table: bytes = NON_WHITESPACE_BYTES) -> TokenBatch:
        """Tokenise each text into maximal runs of bytes in the given ``byte_class``."""
        in_token = self.matches(byte_table)
        is_boundary = np.ones(len(in_token) + 1, bool)
        np.not_equal(in_token[1:], in_token[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(in_token & is_boundary[:-1])
        ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
        hashes = _hash_spans(self.codes, starts, ends - starts)
        return TokenBatch(starts, ends, hashes, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class TokenBatch:
    """Token byte spans and their 64-bit hashes; ``bounds`` holds the per-text token offsets."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return offsets_to_segment_ids(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``width`` tokens within a text."""
        window_starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        rolling_hashes = np.zeros(max(len(self.hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += self.hashes[offset : offset + len(rolling_hashes)]
        return window_starts, mix64(rolling_hashes[window_starts])


def _hash_spans(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans in 8-byte chunks, salting each chunk with the remaining byte count."""
    chunk_counts = (lengths + 7) >> 3
    offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = (np.repeat(lengths, chunk_counts) - offsets).view(np.uint64)
    values = sliding_uint64(codes)[np.repeat(starts, chunk_counts) + offsets]
    values <<= (8 - np.minimum(remaining_bytes, 8)) << 3
    return segment_sums(
        mix64(mix64(values) + remaining_bytes * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts),
    )
