"""Column and DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.arrays import find_run_offsets
from millwright.llm.texts import TextBatch

# Sorted, disjoint, half-open ranges of UTF-8 bytes.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# Small enough that arrays with one element per byte of text fit in the CPU cache.
_BATCH_BYTES = 2**18
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2**22
_MAX_ID = 2**63 - 1


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 4 MiB, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, and text data reaches the 64 MiB default.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = _BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``batch_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(np.cumsum(lengths) // batch_bytes))
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_columns: Column | str,
    batch_bytes: int = _BATCH_BYTES,
) -> Column:
    """Apply ``func(TextBatch, *Arrow arrays)`` as an Arrow UDF over batches of bounded size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for row_slice in iter_batch_slices(texts, batch_bytes):
                yield func(
                    TextBatch.of(texts[row_slice]),
                    *(column[row_slice] for column in extra_arrays),
                )

    _limit_arrow_batch_bytes(SparkSession.active())
    inputs = (F.col(c) if isinstance(c, str) else c for c in (text, *extra_columns))
    input_struct = F.struct(*(column.alias(f"c{i}") for i, column in enumerate(inputs)))
    return F.arrow_udf(process_batches, return_type)(input_struct)


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches of bounded size."""
    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_arrow_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must keep group sizes bounded."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that collides with no column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once, however often it is referenced.

    The optimizer inlines an ordinary expression at each use, but not the input of a generator.
    """
    return F.explode(F.array(expr))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    struct_column = unique_column_name(df, "_fields")
    df = df.withColumn(struct_column, evaluate_once(struct))
    fields = df.schema[struct_column].dataType.names
    return df.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null key that sorts by integer id, nulls last, and is equal for duplicate rows.

    Rows that share an id but differ in ``content_columns`` get different keys.
    """
    row_id = F.col(id_column).cast("bigint")
    digest = F.xxhash64(
        row_id.isNull(), *(F.coalesce(name, F.lit("")) for name in content_columns)
    )
    return F.struct(
        F.coalesce(row_id, F.lit(_MAX_ID)).alias("id"), digest.alias("digest")
    )


def join_skewed(
    df: DataFrame, aggregated_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``join_key`` so that Spark can split skewed partitions.

    AQE only optimizes a skewed join if both sides come directly from a shuffle, so the aggregate's
    existing partitioning by the join key is hidden from the planner.
    """
    return df.join(
        aggregated_df.withColumn(join_key, evaluate_once(F.col(join_key))),
        join_key,
        how,
    )


def replicate_rows(
    df: DataFrame, key: str, count_column: str, index_column: str
) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 0 in ``index_column``.

    Counts must be positive. Rows are exploded in two steps with a shuffle on ``key`` between them,
    so each step's fan-out per row is only the square root of the count.
    """
    stride = F.ceil(F.sqrt(count_column))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = df.withColumn(index_column, F.explode(F.sequence(F.lit(0), stride - 1)))
    copy_indices = F.sequence(index_column, F.col(count_column) - 1, stride)
    return exploded.repartition(n_partitions, key, index_column).withColumn(
        index_column, F.explode(copy_indices)
    )


def remove_byte_spans(text: Column | str, spans: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text`` that lie outside ``spans``."""

    def remove_spans(texts: TextBatch, span_lists: pa.Array) -> pa.Array:
        segments_per_row = map(_slice_outside_spans, texts, span_lists.to_pylist())
        return pa.array(
            [b"".join(segments) for segments in segments_per_row], pa.binary()
        )

    return apply_text_udf(remove_spans, "binary", text, spans)


def remove_text_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove every character of ``text`` that has a byte in ``spans``. Nulls are preserved."""

    def remove_spans(texts: TextBatch, span_lists: pa.Array) -> pa.Array:
        segments_per_row = map(_slice_outside_spans, texts, span_lists.to_pylist())
        cleaned = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in segments_per_row
        ]
        return pa.array(cleaned, pa.string())

    has_spans = F.size(spans) > 0
    original = F.col(text) if isinstance(text, str) else text
    return F.when(
        has_spans,
        apply_text_udf(remove_spans, "string", F.when(has_spans, original), spans),
    ).otherwise(original)


def _slice_outside_spans(text: bytes, spans: Sequence[dict[str, int]]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]
