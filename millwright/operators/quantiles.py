"""Exact order statistics for groups of any size.

``percentile`` holds a group's values in one task's memory. This module instead counts the values,
ranks them with a distributed running sum, and selects the required ranks with a regular aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators import scans
from millwright.operators.series import Series
from millwright.operators.skew import (
    GroupSizes,
    repartition_by_row_count,
    get_rows_per_task,
)
from millwright.sources.scratch import materialize


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    extra_scans: Mapping[str, scans.Scan] | None = None,
) -> DataFrame:
    """Return one ranked row per group and distinct ``value``, including null.

    ``count`` is the value's frequency, ``rank`` the number of non-null values at or below it, and
    ``known`` the group's non-null count. Any ``extra_scans`` are computed over the same rows.
    """
    counts_df = materialize(_value_counts(df.select(*keys, "value")))
    weight = F.expr("IF(value IS NULL, 0, count)")
    rank_scans = {
        "rank": scans.running_sum(weight),
        "known": scans.group_aggregate(F.sum, weight),
    }
    series = Series.of(counts_df, keys, ["value"])
    return series.scanner({**rank_scans, **(extra_scans or {})})(
        series.spread(counts_df.count())
    ).rows


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their ``count``.

    Partial aggregation holds every distinct row of an input split, so it only suits low-cardinality
    data or hot keys. Other values are counted after a shuffle into partitions of bounded size.
    """
    columns = df.columns
    row_count, distinct_count = df.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64("*"))
    ).first()
    if distinct_count <= get_rows_per_task(df.sparkSession):
        return df.groupBy(columns).count()
    is_hot = Series.of(df, columns, ["value"], GroupSizes(row_count, row_count)).is_hot
    infrequent_df = repartition_by_row_count(df.where(~is_hot), columns, row_count)
    return (
        infrequent_df.groupBy(columns)
        .count()
        .union(df.where(is_hot).groupBy(columns).count())
    )


def value_at_rank(rank: Column, column: str = "value") -> Column:
    """Aggregate ``rank_values`` output to the ``value`` (or ``rank``) at a 1-based ascending rank."""
    return F.min(F.when(F.col("rank") >= rank, F.col(column)))


def quantile(probability: float) -> Column:
    """Aggregate ``rank_values`` output to a quantile, using linear interpolation."""
    index = (F.col("known") - 1) * probability
    lower = value_at_rank(F.floor(index) + 1)
    upper = value_at_rank(F.ceil(index) + 1)
    return lower + F.max(index - F.floor(index)) * (upper - lower)
