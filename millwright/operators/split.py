"""Exact global row ranking, and the train/test holdout splits built on it."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from millwright.operators.series import BLOCK_COLUMN, Series
from millwright.operators.skew import as_json, json_literal, sort_key
from millwright.spec import FeatureSpec

TRAIN_SHARE = Fraction(4, 5)
SPLIT_METHODS = ("time", "machine")

# Approximate number of keys sorted per step of the boundary search, regardless of table size.
_KEYS_TO_SORT = 50_000


def get_split_order(spec: FeatureSpec, by: str) -> tuple[str, ...]:
    """Return the sort columns for splitting by ``time`` or by ``machine``.

    The latest readings or highest machine ids come last. Machine ids sort as text, by code point.
    """
    if by not in SPLIT_METHODS:
        raise ValueError(f"cannot split by {by!r}; choose from {SPLIT_METHODS}")
    return (spec.time, spec.key, *spec.ids) if by == "time" else (spec.key, *spec.order)


class GlobalRanking:
    """A global row ranking that avoids a single-partition sort.

    Rows are range-partitioned into a bounded number of blocks, whose row counts give their offsets.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str]) -> None:
        series = Series.of(rows, [], order)
        sizes = dict(series.rows.groupBy(BLOCK_COLUMN).count().collect())
        self._starts = [
            0,
            *accumulate(sizes.get(n, 0) for n in range(series.last_block + 1)),
        ]
        self._rows = series.rows
        self._key = sort_key(order)
        self._place = F.row_number().over(series.block_window)
        self.total: int = self._starts[-1]

    def numbered(self, name: str = "position") -> DataFrame:
        """Return the rows with their 1-based position in column ``name``."""
        return self._rows.withColumn(name, self._position()).drop(BLOCK_COLUMN)

    def first(self, count: int) -> Column:
        """Return a predicate that matches exactly the first ``count`` rows.

        Only the block with the boundary is sorted, so a wide table is split without a shuffle.
        """
        return self.firsts([count])[0]

    def firsts(self, counts: Sequence[int]) -> list[Column]:
        """Return the ``first`` predicate for each count, using a single pass over the rows."""
        cutoffs = {count for count in counts if 0 < count < self.total}
        conditions = {count: F.lit(count > 0) for count in counts}
        if cutoffs:
            blocks = {bisect_left(self._starts, count) - 1 for count in cutoffs}
            boundaries = (
                self._rows.where(F.col(BLOCK_COLUMN).isin(blocks))
                .select(self._key.alias("key"), self._position().alias("position"))
                .where(F.col("position").isin(cutoffs))
            )
            keys = dict(boundaries.select("position", as_json("key")).collect())
            key_type = boundaries.schema["key"].dataType
            conditions |= {
                n: self._key <= json_literal(keys[n], key_type) for n in cutoffs
            }
        return [conditions[count] for count in counts]

    def _position(self) -> Column:
        return (
            F.get(json_literal(str(self._starts), ArrayType(LongType())), BLOCK_COLUMN)
            + self._place
        )


def find_key_at_position(
    rows: DataFrame, order: Sequence[str], position: int, total: int
) -> Column:
    """Return the ``sort_key`` at a 1-based ``position`` among ``total`` rows, as a literal.

    Two sampled pivots closely bracket the position, and exact counts determine which range to
    search next. Sampling affects only how fast the search converges. When few keys lie between the
    pivots, the counting pass also sorts them and selects the result.
    """
    keys = rows.select(sort_key(order).alias("key"))
    key = F.col("key")
    while total > _KEYS_TO_SORT:
        margin = 2 / _KEYS_TO_SORT**0.5
        quantiles = max(position / total - margin, 0.0), min(
            position / total + margin, 1.0
        )
        offsets = (f"int({quantile}D * (size(keys) - 1))" for quantile in quantiles)
        low, high = _collect_keys_at_offsets(
            keys.sample(_KEYS_TO_SORT / total, seed=0), *offsets
        )
        conditions = key < low, key <= low, key < high, key <= high
        in_range = (key > low) & (key < high)
        result = F.lit(None)
        if 2 * margin * total <= _KEYS_TO_SORT:
            candidates = F.expr("sort_array(collect_list(key) FILTER (WHERE enclosed))")
            result = as_json(
                F.get(candidates, (position - 1 - F.count_if(key <= low)).cast("int"))
            )
        counts_df = keys.withColumn("enclosed", in_range).agg(
            result, *map(F.count_if, conditions)
        )
        result_json, n_lt_low, n_le_low, n_lt_high, n_le_high = counts_df.first()
        if result_json is not None:
            return json_literal(result_json, keys.schema["key"].dataType)
        if position <= n_lt_low:
            keys, total = keys.where(key < low), n_lt_low
        elif position <= n_le_low:
            return low
        elif position <= n_lt_high:
            keys = keys.where(in_range)
            position = position - n_le_low
            total = n_lt_high - n_le_low
        elif position <= n_le_high:
            return high
        else:
            keys = keys.where(key > high)
            position = position - n_le_high
            total = total - n_le_high
    return _collect_keys_at_offsets(keys, str(position - 1))[0]


def _collect_keys_at_offsets(keys: DataFrame, *offsets: str) -> list[Column]:
    """Sort a bounded table of keys in ascending order and return those at the 0-based offsets."""
    sorted_df = keys.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    selected_df = sorted_df.selectExpr(
        *(f"keys[{i}] AS key_{n}" for n, i in enumerate(offsets))
    )
    json_keys = selected_df.select(*map(as_json, selected_df.columns)).first()
    return [
        json_literal(json_key, keys.schema["key"].dataType) for json_key in json_keys
    ]


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")


def assign_holdout(
    rows: DataFrame, spec: FeatureSpec, by: str = "time", share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Add ``split``: ``train`` for the first ``floor(share * n)`` rows, ``test`` for the rest."""
    order = get_split_order(spec, by)
    total = rows.count()
    train_count = int(share * total)
    is_train = F.lit(train_count > 0)
    if 0 < train_count < total:
        is_train = sort_key(order) <= find_key_at_position(
            rows, order, train_count, total
        )
    return rows.withColumn("split", _split_name(is_train))


def split_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from the output of ``assign_holdout``."""
    return split_df.where("split = 'train'"), split_df.where("split = 'test'")


def assign_holdout_with_position(
    rows: DataFrame, spec: FeatureSpec, by: str, share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Like ``assign_holdout``, but also add each row's ``position``."""
    ranking = GlobalRanking(rows, get_split_order(spec, by))
    is_train = F.col("position") <= int(share * ranking.total)
    return ranking.numbered().withColumn("split", _split_name(is_train))


def summarize_split(split_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Summarize the row count, actual time range, failures and machines of each holdout split."""
    per_machine_df = split_df.groupBy(spec.key, "split").agg(
        F.count("*").alias("row_count"),
        F.min(spec.time).alias("first_ts"),
        F.max(spec.time).alias("last_ts"),
        F.count_if(F.col(spec.label) == 1).alias("failures"),
    )
    in_train_set = F.bool_or(F.col("split") == "train").over(
        Window.partitionBy(spec.key)
    )
    return (
        per_machine_df.withColumn("trained_on", in_train_set)
        .groupBy("split")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("failures").alias("failures"),
            (F.sum("failures") / F.sum("row_count")).alias("prevalence"),
            F.count("*").alias("machines"),
            F.count_if(~F.col("trained_on")).alias("unseen_machines"),
        )
    )


def estimate_time_cutoff(
    rows: DataFrame, spec: FeatureSpec, share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Estimate the inclusive time cutoff at quantile ``share``, with exact counts on either side.

    Unlike ``assign_holdout``, it keeps equal timestamps together. Empty input returns no rows.
    """
    time = F.col(spec.time)
    cutoff = rows.agg(F.percentile_approx(time, float(share), 10_000)).scalar()
    return (
        rows.withColumn("is_train", time <= cutoff)
        .agg(
            F.count("*").alias("total_rows"),
            F.max(F.when(F.col("is_train"), time)).alias("cutoff_ts"),
            F.count_if("is_train").alias("train_rows"),
            F.count_if(~F.col("is_train")).alias("test_rows"),
            F.count_if(~F.col("is_train") & (F.col(spec.label) == 1)).alias(
                "test_failures"
            ),
        )
        .where("total_rows > 0")
    )
