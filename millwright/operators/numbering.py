"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.sources.scratch import materialize


def numbered(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number, ordered by ``order_by``, as ``output_col``.

    The rows are range-partitioned, sorted and materialized, so the numbers are stable across task
    retries. This reads the input twice, so materialize expensive inputs first.
    """
    local_id_exprs = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(local_id_exprs))
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        {"_range": p, "_shift": start - min_id}
        for (p, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets_table = pa.Table.from_pylist(
        offsets, pa.schema({"_range": pa.int32(), "_shift": pa.int64()})
    )
    joined_df = sorted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets_table)), "_range"
    )
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )
