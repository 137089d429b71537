"""Deterministic, size-bounded sampling for training classifiers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame,
    id_cols: Sequence[str],
    limit: int | None,
    row_count: int | None = None,
) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``id_cols`` hashes, or all rows if there is no limit.

    The sample does not depend on the partitioning. Pass ``row_count``, if known, to avoid a count.
    """
    if (
        limit is None
        or (row_count := df.count() if row_count is None else row_count) <= limit
    ):
        return df
    return (
        _prefilter_candidates(df, id_cols, limit, row_count)
        .orderBy(_uniform_hash(id_cols), *id_cols)
        .limit(limit)
    )


def stratified_sample(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    quotas: Mapping[int, int],
    class_counts: Mapping[int, int],
) -> DataFrame:
    """Take a ``bounded_sample`` of each class, given its quota (which must be positive) and row count.

    Only the hashes are sorted, to find each class's cutoff. The rows are then filtered in a single
    scan without a shuffle, unless hashes tie at the cutoff.
    """
    is_sampled, fallback_dfs = F.lit(False), []
    for label, quota in quotas.items():
        in_class = F.col(label_col) == label
        if quota >= class_counts[label]:
            is_sampled |= in_class
            continue
        candidates_df = _prefilter_candidates(
            df.where(in_class), id_cols, quota, class_counts[label]
        )
        cutoff_rows = (
            candidates_df.select(_uniform_hash(id_cols).alias("draw"))
            .orderBy("draw")
            .offset(quota - 1)
            .take(2)
        )
        if len(set(cutoff_rows)) == 2:
            is_sampled |= in_class & (_uniform_hash(id_cols) <= cutoff_rows[0].draw)
        else:
            fallback_dfs.append(
                bounded_sample(df.where(in_class), id_cols, quota, class_counts[label])
            )
    return reduce(DataFrame.union, fallback_dfs, df.where(is_sampled))


def _uniform_hash(id_cols: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*id_cols), 11) / 2**53


def _prefilter_candidates(
    df: DataFrame, id_cols: Sequence[str], limit: int, row_count: int
) -> DataFrame:
    # Keep the required rows plus a margin of ten standard deviations, so the sort stays small.
    return df.where(_uniform_hash(id_cols) < (limit + 10 * limit**0.5 + 50) / row_count)
