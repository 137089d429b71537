"""Executor-side steps of near-duplicate detection: MinHash sketching and per-tile joins."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from millwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from millwright.llm.columns import list_array, struct_array
from millwright.llm.texts import TextBatch


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    A text is represented by its set of shingles of ``shingle_words`` words; a shorter text becomes
    a single shingle. Words are split on ASCII whitespace, and A-Z are lowercased. Two texts are
    near duplicates if the Jaccard similarity of their sets is at least ``threshold``.

    A pair is a candidate if enough of its ``coordinates`` MinHash values collide. ``miss_rate``
    bounds the false-negative probability for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.min_collisions < 1:
            raise ValueError(
                "the threshold must be in (0, 1]; a low one needs more coordinates"
            )

    @property
    def min_collisions(self) -> int:
        """The most matching coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, so that comparisons to it are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, texts: TextBatch) -> pa.ListArray:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = texts.lower().split()
        window_starts, hashes = words.windows(self.shingle_words)
        offsets = np.searchsorted(window_starts, words.bounds)
        is_short = (words.counts > 0) & (words.counts < self.shingle_words)
        counts = words.counts[is_short]
        positional_hashes = words.hashes[
            concat_ranges(words.bounds[:-1][is_short], counts)
        ]
        positional_hashes += concat_ranges(0, counts).view(np.uint64)
        hashes = np.insert(
            hashes,
            offsets[:-1][is_short],
            segment_sums(mix64(positional_hashes), lengths_to_offsets(counts)),
        )
        hashes = hashes.view(np.int64)
        offsets = offsets + lengths_to_offsets(is_short)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        unique_indices = find_run_offsets(offsets_to_segment_ids(offsets), hashes)[:-1]
        return list_array(
            hashes[unique_indices], np.searchsorted(unique_indices, offsets)
        )

    def sketch(self, texts: TextBatch) -> pa.Array:
        """Return each shingle set's size, 128-bit exact-match fingerprint and MinHash signature."""
        shingle_sets = self.shingles(texts)
        hashes = shingle_sets.values.to_numpy().view(np.uint64)
        offsets = shingle_sets.offsets.to_numpy()
        high, low = (
            segment_sums(values, offsets).view(np.int64)
            for values in (hashes, mix64(hashes))
        )
        return struct_array(
            size=np.diff(offsets).astype(np.int64),
            fingerprint=struct_array(high=high, low=low),
            signature=self._signatures(shingle_sets),
        )

    def describe(self, texts: TextBatch) -> pa.Array:
        """Return each text's MinHash signature and shingle set."""
        shingle_sets = self.shingles(texts)
        return struct_array(
            signature=self._signatures(shingle_sets), shingles=shingle_sets
        )

    def _signatures(self, shingle_sets: pa.ListArray) -> pa.ListArray:
        """Compute the minimum hash of each set under one permutation per coordinate."""
        hashes = shingle_sets.values.to_numpy().view(np.uint64)
        offsets = shingle_sets.offsets.to_numpy()
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(shingle_sets), self.coordinates), np.uint64)
        multipliers = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            | 1
        )
        for coordinate, multiplier in enumerate(multipliers):
            min_hashes[non_empty, coordinate] = np.minimum.reduceat(
                hashes * multiplier, offsets[non_empty]
            )
        return list_array(
            min_hashes.view(np.int64).ravel(),
            np.arange(len(offsets)) * self.coordinates,
        )


class _RaggedArray:
    """Variable-length rows stored as flat values and offsets, as in an Arrow list column."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray) -> None:
        self.values = values
        self.bounds = bounds
        self.sizes = np.diff(bounds)

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> _RaggedArray:
        lists = column.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self, indices: np.ndarray) -> np.ndarray:
        return self.values[concat_ranges(self.bounds[indices], self.sizes[indices])]


def link_tile(min_collisions: int, ratio: tuple[int, int], tile: pa.Table) -> pa.Table:
    """Similarity-join a tile's ``probe`` rows to all its rows and return the merged components.

    Each row has its current component in ``root``, its ``signature`` and ``shingles``, and its
    indexed coordinates in ``posted``. A probe merges only those short posting lists, skipping rows
    already in its component. Collisions are counted on the signatures, so long posting lists are
    never read. The remaining candidates are verified on the full shingle sets, most collisions
    first. The result has one row per merged component, not per pair; the tile's ``hub`` always
    remains a root.
    """
    hub = tile["hub"][0].as_py()
    initial_roots = tile["root"].to_numpy()
    signatures = _RaggedArray.of(tile["signature"]).values.reshape(len(tile), -1)
    postings = _RaggedArray.of(tile["posted"])
    shingle_sets = _RaggedArray.of(tile["shingles"])
    vocabulary, shingle_sets.values = np.unique(
        shingle_sets.values, return_inverse=True
    )

    row_ids = offsets_to_segment_ids(postings.bounds)
    tokens = (
        signatures[row_ids, postings.values] * signatures.shape[1] + postings.values
    )
    _, postings.values, lengths = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    inverted_index = _RaggedArray(
        row_ids[np.argsort(postings.values)], lengths_to_offsets(lengths)
    )

    roots = initial_roots.copy()
    unprobed = np.ones(len(tile), bool)
    in_probe = np.zeros(len(vocabulary), bool)
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        unprobed[probe] = False
        shares_token = (
            np.bincount(inverted_index.rows(postings.row(probe)), minlength=len(tile))
            > 0
        )
        candidates = np.flatnonzero(shares_token & unprobed & (roots != roots[probe]))
        collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
        candidates = candidates[np.argsort(-collisions)][
            : (collisions >= min_collisions).sum()
        ]
        in_probe[shingle_sets.row(probe)] = True
        batch_size = 1
        while len(candidates := candidates[roots[candidates] != roots[probe]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            intersection = segment_sums(
                in_probe[shingle_sets.rows(batch)],
                lengths_to_offsets(shingle_sets.sizes[batch]),
            )
            union = shingle_sets.sizes[batch] + shingle_sets.sizes[probe] - intersection
            if len(matches := batch[ratio[1] * intersection >= ratio[0] * union]):
                merged = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, merged, kind="sort")] = (
                    hub if hub in merged else merged.min()
                )
        in_probe[shingle_sets.row(probe)] = False

    changed = np.flatnonzero(roots != initial_roots)
    changed = changed[np.unique(initial_roots[changed], return_index=True)[1]]
    hubs = np.full(len(changed), hub)
    return pa.table(
        {"hub": hubs, "node": initial_roots[changed], "root": roots[changed]}
    )
