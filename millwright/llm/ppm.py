"""Prediction by partial matching (PPM): a pretrained byte model with escapes and symbol exclusion.

A byte is coded in the longest context in which it was observed. Each longer context with other
observed bytes costs an escape, estimated with Moffat's method C, and excludes those bytes from the
shorter contexts. After the empty context, the model backs off to a uniform distribution over the
remaining bytes and the end-of-text symbol.

The full context trie is never built on one machine. Its leaves are stored as a table of counts.
All contexts of a byte share a short suffix, so they lie in one branch, and each task rebuilds whole
branches. Only the stem, the levels with the shortest contexts, is broadcast. Branch and stem sizes
are both bounded by the alphabet, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.additive import KeyExtractor, sum_by_key, count_keys
from millwright.llm.arrays import find_run_offsets, segment_sums
from millwright.llm.columns import map_arrow_groups
from millwright.llm.texts import TextBatch

# A key packs a context and the next symbol, oldest first. Symbol 0 pads the start of a text,
# 1 to 256 are bytes, and 257 is the end-of-text symbol.
_BITS, _END = 9, 257
_MAX_ORDER, _STEM_LEVELS = 5, 3
_KEYS_PER_GROUP = 2**16


@dataclass(frozen=True)
class PpmModel:
    """PPM model backed by the ``counts`` of each symbol after each context of ``order`` bytes.

    The counts table can be saved and used to rebuild the model. Score with
    ``additive.score_texts``: ``log10_prob`` covers the text's UTF-8 bytes, with A-Z lowercased,
    and the end-of-text symbol.
    """

    counts: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text", order: int = 4) -> PpmModel:
        """Fit symbol counts on all rows. Empty input gives a uniform model over the 257 symbols."""
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
        return cls(count_keys(docs, text, partial(_extract_keys, order)), order)

    @property
    def keys_of(self) -> KeyExtractor:
        """The function that extracts one key per symbol from a batch of texts."""
        return partial(_extract_keys, self.order)

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add the ``log10_prob`` of each row's ``key`` and a ``known`` flag (seen in training)."""
        n_levels = min(self.order, _STEM_LEVELS)
        stem_counts = (
            self.counts.groupBy(F.col("key").bitwiseAND(_symbol_mask(n_levels)))
            .sum("count")
            .toArrow()
        )
        stem = _build_trie_levels(
            [], *(column.to_numpy() for column in stem_counts.columns), n_levels
        )
        broadcast_stem = df.sparkSession.sparkContext.broadcast(
            [vars(level) for level in stem]
        )

        query_keys = df.select("key").distinct().withColumn("count", F.lit(0))
        branch_key = F.shiftright("key", _BITS).bitwiseAND(_symbol_mask(n_levels))
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        group_id = F.pmod(
            F.xxhash64(branch_key),
            F.lit(self.counts.count() // _KEYS_PER_GROUP + n_partitions),
        )
        grouped = self.counts.unionByName(query_keys).withColumn("group", group_id)
        score_group = partial(_score_branches, broadcast_stem, self.order)
        schema = "key bigint, log10_prob double, known boolean"
        return df.join(map_arrow_groups(grouped, ["group"], score_group, schema), "key")


def _symbol_mask(n_symbols: int) -> int:
    return (1 << _BITS * n_symbols) - 1


def _extract_keys(order: int, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.insert(
        texts.lower().codes.astype(np.int16) + 1, texts.bounds[1:], _END
    )
    symbols = symbols.astype(np.int64)
    bounds = texts.bounds + np.arange(len(texts.bounds))
    keys = symbols.copy()
    for lag in range(1, order + 1):
        keys[lag:] |= symbols[:-lag] << _BITS * lag
    for position in range(order):
        keys[bounds[:-1][np.diff(bounds) > position] + position] &= _symbol_mask(
            position + 1
        )
    return keys, bounds


@dataclass(frozen=True)
class _TrieLevel:
    """The trie nodes for all contexts of one length.

    ``keys`` and ``counts`` describe their edges. For each entry in ``contexts``, ``nodes`` holds
    its total count, its number of distinct symbols, and the total count of those symbols in the
    next shorter context.
    """

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    nodes: np.ndarray


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in sorted ``keys`` and return their values, or zeros if missing."""
    positions = np.searchsorted(keys, query_keys)
    found = np.flatnonzero(np.append(keys, -1)[positions] == query_keys)
    result = np.zeros((len(query_keys), *values.shape[1:]), np.int64)
    result[found] = values[positions[found]]
    return result


def _build_trie_levels(
    stem: list[_TrieLevel], keys: np.ndarray, counts: np.ndarray, n_levels: int
) -> list[_TrieLevel]:
    """Return ``stem`` extended to ``n_levels`` levels, using the counts of the longest keys."""
    levels = list(stem)
    for length in range(len(stem), n_levels):
        edges, totals = sum_by_key(keys & _symbol_mask(length + 1), counts)
        backoff_counts = np.zeros_like(totals)
        if levels:
            backoff_counts = _lookup_sorted(
                levels[-1].keys, levels[-1].counts, edges & _symbol_mask(length)
            )
        bounds = find_run_offsets(edges >> _BITS)
        nodes = np.column_stack(
            [
                segment_sums(totals, bounds),
                np.diff(bounds),
                segment_sums(backoff_counts, bounds),
            ]
        )
        levels.append(_TrieLevel(edges, totals, edges[bounds[:-1]] >> _BITS, nodes))
    return levels


def _score_branches(shipped: Broadcast, order: int, group: pa.Table) -> pa.Table:
    """Score a group's query keys (count 0) against the trie branches built from its other rows."""
    keys = group["key"].to_numpy()
    counts = group["count"].to_numpy()
    stem = [_TrieLevel(**level) for level in shipped.value]
    levels = _build_trie_levels(stem, keys[counts > 0], counts[counts > 0], order + 1)
    query_keys = keys[counts == 0]

    probability = np.ones(len(query_keys))
    unmatched = np.ones(len(query_keys), bool)
    excluded_count = n_excluded_symbols = 0
    for length, level in reversed(list(enumerate(levels))):
        edges = query_keys & _symbol_mask(length + 1)
        count = _lookup_sorted(level.keys, level.counts, edges)
        total, n_symbols, backoff_count = _lookup_sorted(
            level.contexts, level.nodes, edges >> _BITS
        ).T
        escape_count = n_symbols - n_excluded_symbols
        level_prob = np.where(count > 0, count, escape_count) / np.maximum(
            total - excluded_count + escape_count, 1
        )
        probability *= np.where(unmatched & (escape_count > 0), level_prob, 1)
        unmatched &= count == 0
        excluded_count = backoff_count
        n_excluded_symbols = n_symbols
    probability /= np.where(unmatched, _END - n_excluded_symbols, 1)
    known = _lookup_sorted(levels[-1].keys, levels[-1].counts, query_keys) > 0
    return pa.table(
        {"key": query_keys, "log10_prob": np.log10(probability), "known": known}
    )
