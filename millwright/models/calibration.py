"""Isotonic calibration of model scores to observed failure rates."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.kernels import pool_adjacent_violators
from millwright.operators import scans
from millwright.operators.series import BLOCK_COLUMN, Series

_FAN_IN = 64


def fit_calibration(label_counts: Series) -> DataFrame:
    """Fit an exact isotonic regression to each group of ``count_labels_by_score`` output.

    Returns a step function as a table: each ``calibrated_probability`` applies from its ``score``
    up to the next step's. Adjacent violators can be pooled in any order, so each block is pooled
    independently and the few remaining pools are merged in a tree reduction. A task holds only
    one batch and those pools in memory.
    """
    keys = label_counts.block_keys
    points_df = label_counts.rows.selectExpr(
        *keys, "score", "positives + negatives AS row_count", "positives AS failures"
    )

    def pool_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys_pdf = batch.select(keys).to_pandas()
            is_block_start = (keys_pdf != keys_pdf.shift()).any(axis=1).to_numpy()
            totals = [batch[name].to_numpy() for name in ("row_count", "failures")]
            pool_starts = pool_adjacent_violators(*totals, is_block_start)
            pool_totals = [np.add.reduceat(values, pool_starts) for values in totals]
            pools = pa.record_batch(
                [*batch.take(pool_starts).columns[:-2], *pool_totals], batch.schema
            )
            last_block_start = np.flatnonzero(is_block_start[pool_starts])[-1]
            pending = [pools[last_block_start:]]
            yield pools[:last_block_start]
        yield from pending

    def pool_within_blocks(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "score")
        return sorted_df.mapInArrow(pool_sorted_batches, df.schema)

    pools_df = pool_within_blocks(points_df)
    last_block = label_counts.last_block
    while last_block > 0:
        pools_df = pool_within_blocks(
            pools_df.withColumn(
                BLOCK_COLUMN, F.expr(f"int({BLOCK_COLUMN} DIV {_FAN_IN})")
            )
        )
        last_block //= _FAN_IN
    return pools_df.selectExpr(
        *label_counts.keys, "score", "failures / row_count AS calibrated_probability"
    )


def calibrate(
    df: DataFrame, steps_df: DataFrame, keys: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``calibrated_probability`` of each row's ``score``.

    A score below the first step takes that step's value; a group without steps gets null. Pass
    ``id_cols`` as tie-breakers so that rows with a very frequent score can be split across blocks.
    """
    output_col = "calibrated_probability"
    combined_df = df.unionByName(
        steps_df.select(*keys, "score", output_col), allowMissingColumns=True
    )
    # Nulls sort last, so a step precedes the input rows with the same score.
    filled = Series.of(combined_df, keys, ["score", output_col, *id_cols]).scan(
        {
            "_step": scans.last_non_null(output_col),
            "_first_step": scans.first_non_null(output_col),
        }
    )
    calibrated = F.when(F.isnotnull("score"), F.coalesce("_step", "_first_step"))
    return filled.rows.where(F.isnull(output_col)).select(
        *df.columns, calibrated.alias(output_col)
    )
