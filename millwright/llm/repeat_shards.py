"""Partition a corpus into small shards so that identical byte windows are co-located.

A window's *anchor* is its minimizer: the minimum hash of the shorter substrings it contains.
Identical windows have the same anchor, and adjacent windows usually do too. The first shuffle moves
only anchors. A window whose anchor occurs once is unique and is dropped. The rest are routed by
their anchor's *home*, one of the text blocks in which it occurs. The anchors of a duplicated
passage share a home, so the passage is shuffled as one slice. Hashes are used only for routing, so
a collision adds work but never changes the result.

An anchor with more than ``fan_in`` occurrences is a hot key and is spread over several shards,
which are marked *partial*: a window's first occurrence in one of them may still have an earlier
copy in another. A hot anchor's occurrences are never collected in one task. They are salted on the
map side if they are frequent there, and otherwise when they skew a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    merge_spans,
    mix64,
    offsets_to_segment_ids,
    find_run_offsets,
)
from millwright.llm.columns import map_arrow_groups, map_arrow_partitions
from millwright.llm.texts import TextBatch
from millwright.operators.skew import join_lookup
from millwright.sources.scratch import materialize, materialized

# A run of consecutive windows in the passage identified by an address. An anchor record with zero
# windows is a marker that some of the anchor's occurrences were routed elsewhere.
_RUN_FIELDS = [("address", "<u8"), ("start", "<u4"), ("windows", "<u4")]
_ANCHOR_DTYPE = np.dtype([*_RUN_FIELDS, ("hash", "<u4")])
_SLICE_DTYPE = np.dtype([*_RUN_FIELDS, ("shard", "<i8")])
_PACKED_SCHEMA = "bucket bigint, records binary"

_STRETCH_BYTES = 2**16
_HOME_BYTES = 2**13
_RECORDS_PER_BUCKET = 2**17
_MAX_BUFFERED_RECORDS = 2**19
_CROWDED_RECORDS = 2**20


@dataclass(frozen=True)
class PassageSharder:
    """Executor-side steps of ``shard_passages``.

    ``total_bytes`` is the total size of the passages and ``window`` is the window size in bytes.
    """

    window: int
    anchor_bytes: int
    fan_in: int
    total_bytes: int
    seed: int

    @property
    def _buckets(self) -> int:
        bytes_per_anchor = (self.window - self.anchor_bytes) // 2 + 1
        return self.total_bytes // bytes_per_anchor // _RECORDS_PER_BUCKET + 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every run of windows that share an anchor, packed by the anchor's bucket."""
        buffer, n_buffered = [], 0
        for batch in batches:
            addresses, first_idx = np.unique(
                batch["address"].to_numpy(), return_index=True
            )
            texts = TextBatch.of(batch["data"].take(first_idx))
            for offset in range(0, len(texts.data) - self.window + 1, _STRETCH_BYTES):
                buffer.append(self._runs_from(offset, texts, addresses.view(np.uint64)))
                n_buffered += len(buffer[-1][0])
                if n_buffered >= _MAX_BUFFERED_RECORDS:
                    yield self._pack_anchors(*map(np.concatenate, zip(*buffer)))
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield self._pack_anchors(*map(np.concatenate, zip(*buffer)))

    def _runs_from(
        self, offset: int, texts: TextBatch, addresses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors and runs of the windows that start in one chunk of a batch."""
        chunk = texts.codes[offset : offset + _STRETCH_BYTES + self.window - 1]
        hashes = _hash_windows(chunk, self.anchor_bytes, self.seed)
        minimizers = _sliding_minimum(hashes, self.window - self.anchor_bytes + 1)
        # A run also ends where its anchor recurs, so identical windows never share a run.
        is_boundary = np.append(hashes[-len(minimizers) :] == minimizers, True)
        is_boundary[find_run_offsets(minimizers)] = True
        in_chunk = slice(
            *np.searchsorted(texts.bounds, [offset, offset + len(minimizers)])
        )
        is_boundary[texts.bounds[in_chunk] - offset] = True
        run_bounds = np.flatnonzero(is_boundary) + offset
        text_idx = np.searchsorted(texts.bounds, run_bounds[:-1], "right") - 1
        n_windows = (
            np.minimum(run_bounds[1:], texts.bounds[text_idx + 1] - self.window + 1)
            - run_bounds[:-1]
        )
        valid_idx = np.flatnonzero(n_windows > 0)
        runs = np.zeros(len(valid_idx), _ANCHOR_DTYPE)
        runs["address"], runs["windows"] = (
            addresses[text_idx[valid_idx]],
            n_windows[valid_idx],
        )
        runs["start"] = run_bounds[valid_idx] - texts.bounds[text_idx[valid_idx]]
        return mix64(minimizers[run_bounds[valid_idx] - offset]), runs

    def _pack_anchors(self, anchors: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
        """Pack runs by bucket, salting locally hot anchors to spread them across buckets."""
        distinct, inverse, counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_hot = counts > self.fan_in
        salted = np.where(
            is_hot, mix64(distinct + _hash_run_locations(runs[:1])), distinct
        )
        markers = np.concatenate([distinct[is_hot], salted[is_hot]])
        anchors = np.concatenate([salted[inverse], markers])
        runs = np.concatenate([runs, np.zeros(len(markers), _ANCHOR_DTYPE)])
        runs["hash"] = anchors & 0xFFFFFFFF
        return _pack_records(runs, (anchors >> 32) % self._buckets)

    def thin_out(self, part: pa.Table) -> pa.Table:
        """Move the hot anchors in one part of a bucket to that part's overflow bucket, ``annex``."""
        runs = _unpack_records(part, _ANCHOR_DTYPE)
        distinct, inverse, counts = np.unique(
            runs["hash"], return_inverse=True, return_counts=True
        )
        is_hot = counts > self.fan_in
        markers = np.zeros(is_hot.sum(), _ANCHOR_DTYPE)
        markers["hash"] = distinct[is_hot]
        is_overflow = np.concatenate(
            [is_hot[inverse], np.repeat([True, False], len(markers))]
        )
        buckets = np.where(
            is_overflow, part["annex"][0].as_py(), part["bucket"][0].as_py()
        )
        return pa.table(
            _pack_records(np.concatenate([runs, markers, markers]), buckets)
        )

    def send_home(self, bucket: pa.Table) -> pa.Table:
        """Assign each candidate duplicate run a shard id (odd if partial) and pack by passage."""
        runs = _unpack_records(bucket, _ANCHOR_DTYPE)
        runs = runs.take(np.argsort(runs["hash"]))
        bounds = find_run_offsets(runs["hash"])
        anchor_idx = offsets_to_segment_ids(bounds)
        counts = np.diff(bounds)
        has_windows = runs["windows"] > 0
        location_hashes = np.where(
            has_windows, _hash_run_locations(runs), np.iinfo(np.uint64).max
        )
        home_hashes = np.minimum.reduceat(location_hashes, bounds[:-1])
        n_salts = 2 ** np.ceil(np.log2(np.maximum(counts / self.fan_in, 1))).astype(
            np.uint64
        )
        is_partial = (n_salts > 1) | np.logical_or.reduceat(~has_windows, bounds[:-1])
        shards = (
            mix64(home_hashes[anchor_idx] + location_hashes % n_salts[anchor_idx]) << 1
            | is_partial[anchor_idx]
        )

        candidate_idx = np.flatnonzero(has_windows & (counts[anchor_idx] > 1))
        slices = np.empty(len(candidate_idx), _SLICE_DTYPE)
        slices["shard"] = shards[candidate_idx].view(np.int64)
        for name, _ in _RUN_FIELDS:
            slices[name] = runs[name][candidate_idx]
        return pa.table(_pack_records(slices, slices["address"] % self._buckets))

    def join_runs(self, bucket: pa.Table) -> pa.Table:
        """Merge adjacent runs with the same shard into slices, returning one row per passage."""
        runs = _unpack_records(bucket, _SLICE_DTYPE)
        runs = runs.take(np.lexsort((runs["shard"], runs["address"])))
        group_bounds = find_run_offsets(runs["address"], runs["shard"])
        packed_starts = offsets_to_segment_ids(group_bounds) << 32 | runs["start"]
        starts, ends = merge_spans(packed_starts, packed_starts + runs["windows"])
        slices = runs.take(group_bounds[starts >> 32])
        slices["start"], slices["windows"] = starts & 0xFFFFFFFF, ends - starts
        bounds = find_run_offsets(slices["address"])
        return pa.table(
            {
                "address": slices["address"][bounds[:-1]].view(np.int64),
                "cuts": [
                    slices[start:end].tobytes() for start, end in pairwise(bounds)
                ],
                "size": np.add.reduceat(ends - starts + self.window - 1, bounds[:-1]),
            }
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract each passage's slices, emitting one row per slice."""
        for batch in batches:
            batch = batch.take(
                np.unique(batch["address"].to_numpy(), return_index=True)[1]
            )
            texts, packed = TextBatch.of(batch["data"]), TextBatch.of(batch["cuts"])
            slices = np.frombuffer(packed.data, _SLICE_DTYPE)
            text_idx = offsets_to_segment_ids(packed.bounds // _SLICE_DTYPE.itemsize)
            starts = texts.bounds[text_idx] + slices["start"]
            ends = np.minimum(
                starts + slices["windows"] + self.window - 1, texts.bounds[text_idx + 1]
            )
            slice_data = [
                texts.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx),
                    "start": batch["start"].to_numpy()[text_idx] + slices["start"],
                    "data": pa.array(slice_data, pa.binary()),
                    "shard": slices["shard"] >> 1,
                    "partial": slices["shard"] & 1 == 1,
                }
            )


def shard_passages(
    passages: DataFrame, dealer: PassageSharder
) -> tuple[DataFrame, int]:
    """Return the passage slices that may contain a repeated window, and their total size in bytes.

    Passages and slices both have ``key``, ``start`` and ``data`` columns; slices also have
    ``shard`` and ``partial``.
    """
    passages = passages.withColumn(
        "address", F.xxhash64("key", "start", F.length("data"))
    )
    # Salting depends on a task's batches, so materialize the anchors to keep them stable.
    packed_anchors = map_arrow_partitions(
        passages.select("address", "data"), dealer.anchors, _PACKED_SCHEMA
    )
    metadata_cols = {"task": F.spark_partition_id(), "size": F.length("records")}
    with materialized(packed_anchors.withColumns(metadata_cols)) as anchors:
        runs = map_arrow_groups(
            _uncrowded(anchors, dealer), ["bucket"], dealer.send_home, _PACKED_SCHEMA
        )
        slices_schema = "address bigint, cuts binary, size bigint"
        slices = materialize(
            map_arrow_groups(runs, ["bucket"], dealer.join_runs, slices_schema)
        )
    total_bytes = slices.agg(F.sum("size")).first()[0] or 0
    schema = passages.drop("address").schema.toDDL() + ", shard bigint, partial boolean"
    return (
        map_arrow_partitions(
            passages.join(slices.drop("size"), "address"), dealer.cut, schema
        ),
        total_bytes,
    )


def _uncrowded(anchors: DataFrame, dealer: PassageSharder) -> DataFrame:
    """Rebalance packed anchors by moving hot anchors out of buckets too large for one task.

    A line that occurs a few times in every task is not hot in any of them, but still skews its
    bucket.
    """
    n_parts = F.ceil(F.sum("size") / (_CROWDED_RECORDS * _ANCHOR_DTYPE.itemsize)).alias(
        "parts"
    )
    skewed_buckets = anchors.groupBy("bucket").agg(n_parts).where("parts > 1")
    if skewed_buckets.isEmpty():
        return anchors.select("bucket", "records")
    with_parts = join_lookup(anchors, materialize(skewed_buckets), ["bucket"], "left")
    overflow_bucket = F.xxhash64("bucket", F.pmod(F.xxhash64("task"), "parts")).alias(
        "annex"
    )
    salted = with_parts.where("parts IS NOT NULL").select(
        "bucket", overflow_bucket, "records"
    )
    rebalanced = map_arrow_groups(
        salted, ["bucket", "annex"], dealer.thin_out, _PACKED_SCHEMA
    )
    return (
        with_parts.where("parts IS NULL").select("bucket", "records").union(rebalanced)
    )


def _hash_run_locations(runs: np.ndarray) -> np.ndarray:
    """Hash the location of the text block in which each run starts."""
    return mix64(runs["address"] + runs["start"] // _HOME_BYTES)


def _hash_windows(codes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash the ``length`` bytes at each offset by repeatedly doubling the hashed span."""
    span = min(length, 8)
    hashes = sliding_uint64(codes)[: len(codes) - span + 1] << 8 * (8 - span)
    hashes = mix64(hashes + seed)
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashes ^= hashes >> 32
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket, byte-transposed so that zeros compress well."""
    order = np.argsort(buckets)
    bounds = find_run_offsets(buckets[order])
    record_bytes = (
        records.take(order).view(np.uint8).reshape(len(records), records.itemsize)
    )
    blobs = [record_bytes[start:end].T.tobytes() for start, end in pairwise(bounds)]
    bucket_ids = buckets[order[bounds[:-1]]].view(np.int64)
    return pa.record_batch(
        {"bucket": bucket_ids, "records": pa.array(blobs, pa.binary())}
    )


def _unpack_records(bucket: pa.Table, kind: np.dtype) -> np.ndarray:
    blobs = (np.frombuffer(blob, np.uint8) for blob in bucket["records"].to_pylist())
    byte_planes = np.concatenate(
        [blob.reshape(kind.itemsize, -1) for blob in blobs], axis=1
    )
    return np.frombuffer(byte_planes.T.tobytes(), kind)
