"""Exact substring deduplication using suffix arrays.

Spark distributes candidate passages across shards (``repeat_shards``). Each task builds the suffix
array and Burrows-Wheeler transform of a few shards and expands intervals up to the minimum length
(``bwt``) to group identical windows. All but the earliest window in a group are duplicates.

Heavily duplicated text is spread over several shards. The earliest windows from those shards are
compared in a subsequent pass, so every window is resolved without any single task processing all
copies.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    merge_spans,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from millwright.llm.bwt import build_lcp_array, build_suffix_array
from millwright.llm.columns import (
    SPANS_SCHEMA,
    join_skewed,
    list_array,
    evaluate_once,
    map_arrow_groups,
    row_key,
    struct_array,
    remove_text_spans,
    unique_column_name,
)
from millwright.llm.repeat_shards import PassageSharder, shard_passages
from millwright.llm.texts import TextBatch
from millwright.sources.scratch import materialize, releasing_shuffles

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_INDEX_BYTES = 200_000


def find_repeats(
    docs: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text: str = "text",
    output: str = "repeats",
    fan_in: int = 64,
) -> DataFrame:
    """Add an ``output`` column with the maximal byte ranges that duplicate earlier text.

    A byte is in a range if it is covered by a window of ``min_length`` UTF-8 bytes that also occurs
    in a document with a smaller integer id, or at a lower offset in the same document. Occurrences
    may overlap but never cross document boundaries. ``fan_in`` is the number of copies of a passage
    compared in one shard; it affects only how the work is partitioned, not the result.

    Null, empty and too-short texts have no ranges. Null ids sort last. Rows with the same id and
    text are treated as one document and get the same ranges; rows that share only the id are
    separate documents, ordered by text hash.
    """
    if min_length < 1 or fan_in < 4:
        raise ValueError("min_length must be at least 1, and fan_in at least 4")
    doc_key = row_key(id_column, text)
    text_bytes = F.col(text).cast("binary")
    passages = docs.select(doc_key, F.lit(0).cast("long"), text_bytes).toDF(
        "key", "start", "data"
    )
    with releasing_shuffles(docs.sparkSession):
        ranges_df = reduce(
            DataFrame.unionByName, _iter_repeats_by_pass(passages, min_length, fan_in)
        )

    key_column = unique_column_name(docs, "_key")
    spans_column = unique_column_name(docs, "_spans")
    repeats_df = (
        ranges_df.groupBy(F.col("key").alias(key_column))
        .agg(F.collect_list(F.struct("start", "end")).alias(spans_column))
        .withColumn(
            spans_column, F.arrow_udf(_merge_span_lists, SPANS_SCHEMA)(spans_column)
        )
    )
    joined_df = join_skewed(
        docs.withColumn(key_column, doc_key), repeats_df, key_column, "left"
    )
    return joined_df.withColumn(
        output, F.coalesce(spans_column, F.array().cast(SPANS_SCHEMA))
    ).drop(key_column, spans_column)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the byte ranges found by ``find_repeats`` from each text.

    A character is removed entirely if any of its bytes is in a range. No rows or columns are added
    or dropped: a fully duplicated text becomes empty, and nulls are preserved.
    """
    spans_column = unique_column_name(docs, "_repeats")
    annotated_df = find_repeats(docs, min_length, id_column, text, spans_column)
    return annotated_df.withColumn(
        text, evaluate_once(remove_text_spans(text, spans_column))
    ).drop(spans_column)


def _iter_repeats_by_pass(
    passages: DataFrame, length: int, fan_in: int
) -> Iterator[DataFrame]:
    """Yield the duplicate ranges (``key``, ``start``, ``end``) found in each pass."""
    for pass_index in count():
        total_bytes = passages.agg(F.sum(F.length("data"))).first()[0] or 0
        if pass_index and not total_bytes:
            return
        # Later passes anchor on the full window to separate texts that only share a phrase.
        anchor_bytes = length if pass_index else max(length // 3 - 1, 1)
        pieces, total_bytes = shard_passages(
            passages,
            PassageSharder(length, anchor_bytes, fan_in, total_bytes, pass_index),
        )
        sharded_df = pieces.withColumn(
            "shard", F.pmod("shard", F.lit(total_bytes // _INDEX_BYTES + 1))
        )
        schema = passages.schema.toDDL() + ", end bigint"
        results_df = materialize(
            map_arrow_groups(
                sharded_df, ["shard"], partial(_find_shard_repeats, length), schema
            )
        )
        yield results_df.where(F.col("data").isNull()).drop("data")
        passages = results_df.where(F.col("data").isNotNull()).drop("end")


def _find_shard_repeats(length: int, pieces: pa.Table) -> pa.Table:
    """Return a shard group's duplicate ranges (null ``data``) and unresolved ranges (with ``data``)."""
    texts = TextBatch.of(pieces["data"])
    keys = pieces["key"].combine_chunks()
    symbols = np.insert(
        texts.codes.astype(np.uint16) + _FIRST_BYTE, texts.bounds[1:], _SEPARATOR
    )
    symbols[-1] = _END
    bounds = texts.bounds + np.arange(len(texts.bounds))
    piece_ids = offsets_to_segment_ids(bounds)
    doc_offsets = concat_ranges(pieces["start"].to_numpy(), np.diff(bounds))

    suffixes = build_suffix_array(symbols, length)
    group_starts = np.flatnonzero(
        build_lcp_array(symbols[suffixes - 1], length) < length
    )
    group_ids = offsets_to_segment_ids(np.append(group_starts, len(symbols)))
    positions = (_rank_documents(keys)[piece_ids] << 32 | doc_offsets)[suffixes]
    earliest = np.flatnonzero(
        positions == np.minimum.reduceat(positions, group_starts)[group_ids]
    )
    is_duplicate = np.ones(len(symbols), bool)
    is_first = np.zeros(len(symbols), bool)
    is_duplicate[suffixes[earliest]] = False
    is_first[suffixes[earliest[find_run_offsets(group_ids[earliest])[:-1]]]] = True
    is_full_window = np.arange(len(symbols)) + length < bounds[1:][piece_ids]

    def build_range_table(window_mask: np.ndarray, with_data: bool) -> pa.Table:
        edges = np.flatnonzero(np.diff(window_mask & is_full_window, prepend=False))
        starts = edges[::2]
        sizes = edges[1::2] - edges[::2] + length - 1
        spans = zip((starts - piece_ids[starts]).tolist(), sizes.tolist())
        data = [
            texts.data[start : start + size] if with_data else None
            for start, size in spans
        ]
        columns = (
            keys.take(piece_ids[starts]),
            doc_offsets[starts],
            pa.array(data, pa.binary()),
        )
        return pa.table(
            [*columns, doc_offsets[starts] + sizes], ["key", "start", "data", "end"]
        )

    is_unresolved = is_first & pieces["partial"].to_numpy()[piece_ids]
    return pa.concat_tables(
        [build_range_table(is_duplicate, False), build_range_table(is_unresolved, True)]
    )


def _rank_documents(keys: pa.StructArray) -> np.ndarray:
    """Return the zero-based dense rank of each document key."""
    columns = np.column_stack([field.to_numpy() for field in keys.flatten()])
    return np.unique(columns, axis=0, return_inverse=True)[1].ravel()


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    """Merge overlapping and adjacent byte ranges within each list."""
    row_prefixes = lists.value_parent_indices().to_numpy() << 32
    starts, ends = merge_spans(
        *(row_prefixes | field.to_numpy() for field in lists.flatten().flatten())
    )
    spans = struct_array(start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF)
    return list_array(spans, np.searchsorted(starts >> 32, np.arange(len(lists) + 1)))
