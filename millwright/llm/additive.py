"""Score texts with count-based language models that are too large to broadcast.

A model maps a text to keys (words, or bytes with their contexts), and the text's log probability is
the sum of its keys' log probabilities. The model's counts stay in a DataFrame. A bounded number of
the most frequent keys is broadcast and summed map-side; all other occurrences are joined to the
counts. The result is exact, the texts are never shuffled, and no hot key reaches a join.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import find_run_offsets, segment_sums
from millwright.llm.columns import (
    list_array,
    map_arrow_partitions,
    apply_text_udf,
    iter_batch_slices,
    struct_array,
    unique_column_name,
)
from millwright.llm.texts import TextBatch
from millwright.sources.scratch import materialize

# Returns the 64-bit keys of a batch of texts and the offsets that delimit each text's keys.
KeyExtractor = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]

_MAX_BUFFERED_KEYS = 2**19


class CountModel(Protocol):
    """A language model backed by ``counts``, a DataFrame of ``key`` and ``count``."""

    counts: DataFrame
    keys_of: KeyExtractor

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add ``log10_prob`` and ``known`` (seen in training) for each row's ``key``."""


def count_keys(docs: DataFrame, text_column: str, keys_of: KeyExtractor) -> DataFrame:
    """Count each key's occurrences across all texts, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for (column,) in (batch.columns for batch in batches):
            for row_slice in iter_batch_slices(column):
                keys = np.sort(keys_of(TextBatch.of(column[row_slice]))[0])
                run_offsets = find_run_offsets(keys)
                buffer.append((keys[run_offsets[:-1]], np.diff(run_offsets)))
                if sum(len(keys) for keys, _ in buffer) > 2 * _MAX_BUFFERED_KEYS:
                    buffer = [sum_by_key(*map(np.concatenate, zip(*buffer)))]
                    if len(buffer[0][0]) > _MAX_BUFFERED_KEYS:
                        yield pa.record_batch(list(buffer.pop()), ["key", "count"])
        if buffer:
            yield pa.record_batch(
                list(sum_by_key(*map(np.concatenate, zip(*buffer)))), ["key", "count"]
            )

    partial_counts = map_arrow_partitions(
        docs.select(text_column), count_partition, "key bigint, count bigint"
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys, kind="stable")
    run_offsets = find_run_offsets(keys[order])
    return keys[order[run_offsets[:-1]]], segment_sums(counts[order], run_offsets)


def score_texts(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    text_column: str = "text",
    max_broadcast: int = 2**20,
) -> DataFrame:
    """Replace ``text_column`` with one struct per model: ``n_keys``, ``n_known``, ``log10_prob``.

    Each struct is named after its model. ``max_broadcast`` limits the keys broadcast per model, at
    16 bytes each, and does not affect the result. Rows are scored independently, regardless of
    their other columns, and a null text is scored as an empty string.
    """
    partial_schema = "n_keys bigint, log10_prob double, rare array<bigint>"
    score_columns = {
        name: apply_text_udf(
            partial(
                _score_batch, model.keys_of, _broadcast_top_keys(model, max_broadcast)
            ),
            partial_schema,
            text_column,
        )
        for name, model in models.items()
    }
    row_id_column = unique_column_name(docs, "_row")
    rare_column = unique_column_name(docs, "_rest")
    partial_scores = docs.withColumns(score_columns).drop(*{text_column} - set(models))
    # Generated row ids depend on the partitioning, so materialize them to keep them stable.
    scored = partial_scores = materialize(
        partial_scores.withColumn(row_id_column, F.monotonically_increasing_id())
    )

    for name in models:
        score = F.col(name)
        frequent_score = score.withField(
            "n_known", score["n_keys"] - F.size(score["rare"])
        )
        scored = scored.withColumn(name, frequent_score.dropFields("rare"))
    for name, model in models.items():
        score = F.col(name)
        rare_scores = model.weigh(
            partial_scores.select(row_id_column, F.explode(score["rare"]).alias("key"))
        )
        rare_totals = F.struct(
            F.count_if("known").alias("n_known"),
            F.sum("log10_prob").alias("log10_prob"),
        )
        scored = scored.join(
            rare_scores.groupBy(row_id_column).agg(rare_totals.alias(rare_column)),
            row_id_column,
            "left",
        )
        merged_fields = [
            (score[field] + F.coalesce(F.col(rare_column)[field], F.lit(0))).alias(
                field
            )
            for field in ("n_known", "log10_prob")
        ]
        scored = scored.withColumn(
            name, F.struct(score["n_keys"].alias("n_keys"), *merged_fields)
        ).drop(rare_column)
    return scored.drop(row_id_column)


def _broadcast_top_keys(model: CountModel, limit: int) -> Broadcast:
    """Broadcast up to ``limit`` of the most frequent keys with their log probabilities.

    Keys are selected in whole histogram buckets, so the limit may not be reached.
    """
    bucket = F.floor(8 * F.log2("count")).alias("step")
    histogram = sorted(model.counts.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([n_keys for _, n_keys in histogram]) <= limit
    top_buckets = [
        bucket_id for (bucket_id, _), fits in zip(histogram, within_limit) if fits
    ]
    top_keys = model.weigh(model.counts.where(bucket.isin(top_buckets)).select("key"))
    table = top_keys.select("key", "log10_prob").toArrow()
    # A lookup miss returns index -1, so append a zero weight that leaves the sum unchanged.
    lookup = pd.Index(table["key"].to_numpy()), np.append(
        table["log10_prob"].to_numpy(), 0.0
    )
    return model.counts.sparkSession.sparkContext.broadcast(lookup)


def _score_batch(
    keys_of: KeyExtractor, shipped: Broadcast, texts: TextBatch
) -> pa.Array:
    (top_keys, weights), (keys, offsets) = shipped.value, keys_of(texts)
    lookup_indices = top_keys.get_indexer(keys)
    rare_indices = np.flatnonzero(lookup_indices < 0)
    return struct_array(
        n_keys=np.diff(offsets),
        log10_prob=segment_sums(weights[lookup_indices], offsets),
        rare=list_array(keys[rare_indices], np.searchsorted(rare_indices, offsets)),
    )
