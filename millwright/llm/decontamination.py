"""Detect and remove benchmark contamination in training documents.

The benchmark's normalized word n-grams are broadcast as a hash index. Each task hashes the n-grams
of its documents, looks them up, and verifies every match against the benchmark text, so documents
are never shuffled and hash collisions cannot cause false positives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import merge_spans, find_run_offsets, segment_sums
from millwright.llm.columns import (
    SPANS_ARROW_TYPE,
    SPANS_SCHEMA,
    evaluate_once,
    apply_text_udf,
    struct_array,
    remove_text_spans,
    unique_column_name,
    expand_struct,
)
from millwright.llm.texts import TextBatch, TokenBatch, byte_class
from millwright.sources.scratch import materialize

# After ASCII lowercasing, words consist of digits, a-z and any non-ASCII bytes.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_NON_WORD_TO_SPACE = bytes(
    value if _WORD_BYTES[value] else ord(" ") for value in range(256)
)
_MATCHES_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, hit_spans: {SPANS_SCHEMA}, hit_items: array<string>>"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark test items and the settings used to match them.

    An item matches on any ``window`` consecutive words, or on all its words if it has fewer. An
    item with no words never matches, and one with a null id flags words but is not listed.

    Each index covers about ``part_bytes`` of item text and uses ten times that in memory. A larger
    benchmark is split into parts and the documents are scanned once per part, with the same result.
    """

    items: DataFrame
    id_column: str = "item_id"
    text: str = "text"
    window: int = 10
    part_bytes: int = 16 * 2**20

    def parts(self) -> list[DataFrame]:
        """Hash-partition the distinct (``id``, ``text``) rows into about ``part_bytes`` each."""
        item_id = F.col(self.id_column).cast("string")
        items = self.items.select(item_id.alias("id"), F.col(self.text).alias("text"))
        total_bytes = (
            items.agg(F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))).first()[0]
            or 0
        )
        n_parts = total_bytes // self.part_bytes + 1
        part_id = F.pmod(F.xxhash64("id", "text"), F.lit(n_parts))
        return [items.where(part_id == i).distinct() for i in range(n_parts)]


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Annotate each document with its benchmark matches, ignoring ASCII case and punctuation.

    The new columns are ``n_words``, ``n_hit`` (words covered by a matching benchmark n-gram),
    ``hit_spans`` (the byte ranges of those matches, merged where they overlap) and
    ``hit_items`` (the distinct ids of the matched items, as sorted strings).

    Rows are scanned independently, so duplicates get the same result. A null or empty text has no
    words, an empty benchmark matches nothing, and an n-gram shared by several items lists them all.
    """
    scanned, matches_column = _scan_documents(docs, benchmark, text_column)
    return expand_struct(scanned, F.col(matches_column)).drop(matches_column)


def decontaminate(
    docs: DataFrame,
    benchmark: Benchmark,
    text_column: str = "text",
    remove: Literal["documents", "spans"] = "documents",
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, or remove only the matched spans.

    No columns are added. Rows without a match, including those with null text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned, matches_column = _scan_documents(docs, benchmark, text_column)
    spans = F.col(matches_column)["hit_spans"]
    if remove == "documents":
        return scanned.where(F.size(spans) == 0).drop(matches_column)
    return scanned.withColumn(text_column, remove_text_spans(text_column, spans)).drop(
        matches_column
    )


def _scan_documents(
    docs: DataFrame, benchmark: Benchmark, text_column: str
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a column of matches from all benchmark parts, and that column's name."""
    matches_column = unique_column_name(docs, "_findings")
    sc = docs.sparkSession.sparkContext

    def find_matches(broadcast_index: Broadcast) -> Column:
        return evaluate_once(
            apply_text_udf(
                partial(_findings, broadcast_index),
                _MATCHES_SCHEMA,
                text_column,
                matches_column,
            )
        )

    def broadcast_part(part: DataFrame) -> Broadcast:
        return sc.broadcast(vars(_NgramIndex.of(part.toArrow(), benchmark.window)))

    *earlier, last = benchmark.parts()
    docs = docs.withColumn(matches_column, F.lit(None).cast(_MATCHES_SCHEMA))
    for broadcast_index in map(broadcast_part, earlier):
        docs = materialize(
            docs.withColumn(matches_column, find_matches(broadcast_index))
        )
        broadcast_index.destroy()
    return (
        docs.withColumn(matches_column, find_matches(broadcast_part(last))),
        matches_column,
    )


@dataclass(frozen=True)
class _NgramIndex:
    """A hash index of a benchmark's n-grams, with the data needed to verify a match.

    The n-grams with the hash at index ``h`` are rows ``bounds[h]`` to ``bounds[h + 1]`` of
    ``places``, which holds each n-gram's item index and its start and end offsets in ``data``.
    """

    hashes: pd.Index
    bounds: np.ndarray
    places: np.ndarray
    data: bytes
    ids: list[str | None]
    widths: list[int]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _NgramIndex:
        texts = TextBatch.of(items["text"]).lower()
        words = texts.split(_WORD_BYTES)
        item_indices = words.owners
        item_widths = np.minimum(words.counts, window)
        widths = np.unique(item_widths[item_widths > 0]).tolist()
        hashes = [np.empty(0, np.uint64)]
        postings = [np.empty((0, 3), np.int32)]
        for width in widths:
            first_words, ngram_hashes = words.windows(width)
            width_mask = item_widths[item_indices[first_words]] == width
            posting_fields = [
                item_indices[first_words],
                words.starts[first_words],
                words.ends[first_words + width - 1],
            ]
            hashes.append(ngram_hashes[width_mask])
            postings.append(
                np.stack(posting_fields, axis=1, dtype=np.int32)[width_mask]
            )
        hashes = np.concatenate(hashes)
        postings = np.concatenate(postings)
        order = np.argsort(hashes)
        offsets = find_run_offsets(hashes[order])
        distinct_hashes = pd.Index(hashes[order[offsets[:-1]]])
        return cls(
            distinct_hashes,
            offsets,
            postings[order],
            texts.data,
            items["id"].to_pylist(),
            widths,
        )

    def hits(
        self, texts: TextBatch, words: TokenBatch
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield each verified match's start and end offsets in the batch, and its item ids."""
        ids_by_phrase: dict[bytes, frozenset] = {}
        for width in self.widths:
            first_words, hashes = words.windows(width)
            slots = self.hashes.get_indexer(hashes)
            first_words = first_words[slots >= 0]
            slots = slots[slots >= 0]
            starts = words.starts[first_words]
            ends = words.ends[first_words + width - 1]
            for start, end, slot in zip(starts.tolist(), ends.tolist(), slots.tolist()):
                phrase = _normalize_passage(texts.data[start:end])
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_with(phrase, slot)
                if ids_by_phrase[phrase]:
                    yield start, end, ids_by_phrase[phrase]

    def _items_with(self, phrase: bytes, slot: int) -> frozenset:
        postings = self.places[self.bounds[slot] : self.bounds[slot + 1]].tolist()
        return frozenset(
            self.ids[i]
            for i, start, end in postings
            if _normalize_passage(self.data[start:end]) == phrase
        )


def _normalize_passage(passage: bytes) -> bytes:
    return b" ".join(passage.translate(_NON_WORD_TO_SPACE).split())


def _findings(shipped: Broadcast, texts: TextBatch, earlier: pa.Array) -> pa.Array:
    """Match each text against one benchmark part and merge in its matches from earlier parts."""
    texts = texts.lower()
    words = texts.split(_WORD_BYTES)
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    for row, matches in enumerate(earlier.to_pylist()):
        if matches and matches["hit_spans"]:
            spans[row] = [(span["start"], span["end"]) for span in matches["hit_spans"]]
            item_ids[row] = set(matches["hit_items"])
    for start, end, ids in _NgramIndex(**shipped.value).hits(texts, words):
        row = texts.bounds.searchsorted(start, "right") - 1
        spans[row].append((start - texts.bounds[row], end - texts.bounds[row]))
        item_ids[row] |= ids

    is_matched = np.zeros(len(words.starts), bool)
    for row, matches in spans.items():
        merged = np.column_stack(merge_spans(*np.array(matches).T))
        spans[row] = list(map(tuple, merged.tolist()))
        for start_word, end_word in np.searchsorted(
            words.starts, merged + texts.bounds[row]
        ):
            is_matched[start_word:end_word] = True
    rows = range(len(texts))
    return struct_array(
        n_words=words.counts,
        n_hit=segment_sums(is_matched, words.bounds),
        hit_spans=pa.array([spans[row] for row in rows], SPANS_ARROW_TYPE),
        hit_items=pa.array(
            [sorted(item_ids[row] - {None}) for row in rows], pa.list_(pa.string())
        ),
    )
