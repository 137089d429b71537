"""SentencePiece vocabulary and segmentation lattice for a batch of texts."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from millwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    find_run_offsets,
    stable_sort,
)
from millwright.llm.texts import TextBatch

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK, _UNKNOWN = "▁", " ⁇ "
# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_UTF8_CHAR_LENGTHS = np.repeat(
    np.array([1, 0, 2, 3, 4], np.uint8), [128, 64, 32, 16, 16]
)


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as bytes, with a trie over the pieces that can match text.

    Attributes:
        surfaces: The decoded bytes of each piece id.
        log_weights: The log weight of each piece id in a segmentation.
        byte_ids: The fallback id of each byte.
        branches: The trie's edges as ``node << 8 | byte``; edge ``i`` leads to node ``i + 1``.
        node_ids: The id of the piece that ends at each node, or -1.
        joinable: For each byte pair, whether it can occur inside a piece or a character.
    """

    surfaces: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    branches: pd.Index
    node_ids: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model file with byte fallback, defaulting to the one in ``$TOKENIZER_DIR``.

        Unigram scores are used directly as weights. BPE scores are only ranks, so BPE pieces are
        weighted by Zipf's law. The model's normalisation rules are not applied, which keeps
        encoding lossless.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        surfaces, matchable_ids, byte_ids = [], [], {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(
                    _UNKNOWN.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                matchable_ids += [] if model.is_unused(piece_id) else [piece_id]
        if len(byte_ids) < 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        scores = np.array(model.get_score(list(range(len(model)))))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(model) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls.of(
            surfaces, scores, matchable_ids, [byte_ids[bytes([b])] for b in range(256)]
        )

    @classmethod
    def of(
        cls,
        surfaces: list[bytes],
        log_weights: np.ndarray,
        matchable_ids: list[int],
        byte_ids: list[int],
    ) -> Vocabulary:
        """Build a vocabulary from a list of pieces, indexing ``matchable_ids`` in the trie."""
        children, terminal_ids = {}, {}
        joinable = np.tile(_UTF8_CHAR_LENGTHS == 0, 256)
        for piece_id in matchable_ids:
            node = 0
            for byte in surfaces[piece_id]:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_ids[node] = piece_id
            for left, right in pairwise(surfaces[piece_id]):
                joinable[left << 8 | right] = True
        node_ids = np.array(
            [terminal_ids.get(node, -1) for node in range(len(children) + 1)], np.int32
        )
        trie = pd.Index(list(children), np.int64), node_ids
        pieces = pa.array(surfaces, pa.large_binary())
        return cls(pieces, log_weights, np.array(byte_ids, np.int32), *trie, joinable)

    def spell(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        pieces = TextBatch.of(self.surfaces.take(ids.flatten()))
        bounds = pieces.bounds[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            pieces.data[start:end].removeprefix(b" ") for start, end in pairwise(bounds)
        ]


class Lattice:
    """Lattice of all segmentations of a batch of texts, each prefixed with a space if non-empty.

    No piece crosses a non-joinable byte pair, so the texts split into independent words, and only
    distinct words need nodes. A node is a position in a word and an edge is a piece. ``log_probs``
    holds each edge's log probability given its source node, normalised by a backward pass, so
    summing it along a path gives that path's exact log probability.
    """

    def __init__(self, vocabulary: Vocabulary, texts: TextBatch, alpha: float) -> None:
        non_empty = np.diff(texts.bounds) > 0
        codes = np.insert(texts.codes, texts.bounds[:-1][non_empty], ord(" "))
        self.bounds = texts.bounds + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable.take(
            codes[:-1].astype(np.uint16) << 8 | codes[1:]
        )
        is_boundary[self.bounds] = True
        self._word_bounds = np.flatnonzero(is_boundary)
        self._word_texts = offsets_to_segment_ids(
            np.searchsorted(self._word_bounds, self.bounds)
        )
        buffers = [None, pa.py_buffer(self._word_bounds), pa.py_buffer(codes)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._word_texts), buffers)
        words = words.dictionary_encode()
        distinct_words = TextBatch.of(words.dictionary)
        self._word_shifts = (
            distinct_words.bounds[words.indices.to_numpy()] - self._word_bounds[:-1]
        )
        self._connect(vocabulary, distinct_words, alpha)

    def _connect(self, vocabulary: Vocabulary, words: TextBatch, alpha: float) -> None:
        """Number nodes by distance from the word's end, then build and weight edges in that order."""
        self._end = len(words.data)
        remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
            self._end
        )
        distances, positions = stable_sort(remaining)
        self._nodes = np.zeros(self._end + 1, np.int32)
        self._nodes[positions] = np.arange(self._end)
        matches = _match_pieces(vocabulary, words.codes, remaining)
        out_degrees = np.bincount(
            np.concatenate([starts for _, starts, _ in matches]), minlength=self._end
        )
        self._first = lengths_to_offsets(out_degrees[positions])
        self.ids, self.lengths, self._targets = np.empty((3, self._first[-1]), np.int32)
        next_edge = self._first[self._nodes]
        edge_groups = []
        for length, starts, ids in matches:
            edges = next_edge[starts]
            next_edge[starts] = edges + 1
            self.ids[edges], self.lengths[edges] = ids, length
            self._targets[edges] = np.where(
                remaining[starts] == length, self._end, self._nodes[starts + length]
            )
            edge_groups.append((starts, edges))

        self.log_probs, backward_scores = alpha * vocabulary.log_weights[
            self.ids
        ], np.zeros(self._end + 1)
        for low, high in pairwise(find_run_offsets(distances)):
            edge_offsets = self._first[low : high + 1]
            weights = self.log_probs[edge_offsets[0] : edge_offsets[-1]]
            weights += backward_scores.take(
                self._targets[edge_offsets[0] : edge_offsets[-1]]
            )
            backward_scores[low:high] = np.logaddexp.reduceat(
                weights, edge_offsets[:-1] - edge_offsets[0]
            )
        self.log_probs -= np.repeat(backward_scores[:-1], np.diff(self._first))

        self._cumulative, running_sums = np.exp(self.log_probs), np.zeros(self._end)
        for starts, edges in edge_groups:
            running_sums[starts] = self._cumulative[edges] = (
                running_sums[starts] + self._cumulative[edges]
            )
        self._cumulative[self._first[1:] - 1] = np.inf

    def alternatives(self, edge: int) -> list[int]:
        """Return the other edges with the same source node as ``edge``."""
        node = self._first.searchsorted(edge, "right") - 1
        return [
            other
            for other in range(self._first[node], self._first[node + 1])
            if other != edge
        ]

    def sample(self, offsets: np.ndarray, seeds: np.ndarray) -> list[np.ndarray]:
        """Sample a path from each text's byte offset to its end, and return the edges.

        Each draw depends only on the text's seed and the offset, not on the rest of the batch.
        """
        start_positions = self.bounds[:-1] + offsets
        positions = np.maximum(
            self._word_bounds[:-1], start_positions[self._word_texts]
        )
        word_idx = np.flatnonzero(positions < self._word_bounds[1:])
        positions = positions[word_idx]
        nodes = self._nodes[positions + self._word_shifts[word_idx]]
        seeds = (seeds - self.bounds[:-1].view(np.uint64) * GOLDEN_GAMMA)[
            self._word_texts[word_idx]
        ]
        sampled_edges = np.full(self.bounds[-1], -1, np.int32)
        while len(nodes):
            draws = (
                mix64(seeds + positions.view(np.uint64) * GOLDEN_GAMMA) >> 11
            ).view(np.int64) / 2**53
            edges = self._first.take(nodes)
            pending = np.flatnonzero(draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending.compress(
                    draws[pending] >= self._cumulative[edges[pending]]
                )
            sampled_edges[positions] = edges
            nodes = self._targets[edges]
            active = np.flatnonzero(nodes != self._end)
            positions = positions[active] + self.lengths[edges[active]]
            nodes, seeds = nodes[active], seeds[active]
        starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[starts], np.searchsorted(starts, self.bounds[1:-1])
        )


def _match_pieces(
    vocabulary: Vocabulary, codes: np.ndarray, remaining: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return the pieces matched in a batch of words as (length, positions, ids), longest first.

    ``remaining`` is the number of bytes from each position to the end of its word. Characters
    without a piece of their own use byte fallback.
    """
    matches = []
    has_char_piece = np.zeros(len(codes), bool)
    starts = np.arange(len(codes))
    nodes = np.zeros(len(codes), np.int64)
    while len(starts):
        length = len(matches) + 1
        nodes = (
            vocabulary.branches.get_indexer(nodes << 8 | codes[starts + length - 1]) + 1
        )
        ids = vocabulary.node_ids[nodes]
        found = np.flatnonzero(ids >= 0)
        matches.append((length, starts[found], ids[found]))
        has_char_piece[starts[found]] |= (
            _UTF8_CHAR_LENGTHS.take(codes[starts[found]]) == length
        )
        active = np.flatnonzero((nodes > 0) & (remaining[starts] > length))
        starts, nodes = starts[active], nodes[active]
    fallback_starts = np.flatnonzero(~has_char_piece)
    return [
        *reversed(matches),
        (1, fallback_starts, vocabulary.byte_ids[codes[fallback_starts]]),
    ]
