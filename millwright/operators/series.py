"""Skew-aware window calculations over ordered groups of any size.

A Spark window processes each group in one task, which stalls a cluster when a single machine has a
third of the readings. A ``Series`` splits such groups into blocks of consecutive rows, runs the
window per block, and restores the exact result in one of two ways:

* ``scan`` for unbounded frames (a running count, the last non-null value). Each block is
  aggregated to one row, and the state carried over from other blocks is applied with a broadcast
  join.
* ``look_back`` for frames of a fixed number of rows. Each block is padded with copies of the rows
  that precede it.

Without hot groups, both reduce to an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.operators.scans import Scan, row_position, unbounded_frame
from millwright.operators.skew import (
    GroupSizes,
    repartition_by_row_count,
    sort_key,
    with_blocks,
)
from millwright.sources.scratch import materialize

BLOCK_COLUMN = "_block"
_COPY_COLUMN = "_copy"


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and ordered by ``order``, with a block number in ``BLOCK_COLUMN``.

    Keys must not be null, and ``order`` must be unique within each group. Nulls sort last. Without
    keys the whole table is one group. ``padding`` is the number of preceding rows copied into each
    block, which the next ``look_back`` uses and removes.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    last_block: int
    is_hot: Column
    backwards: bool = False
    padding: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: GroupSizes | None = None,
    ) -> Series:
        """Assign blocks. Counts and samples ``rows`` unless ``sizes`` makes that unnecessary."""
        blocks = with_blocks(rows, keys, order, BLOCK_COLUMN, sizes)
        return cls(blocks.rows, tuple(keys), tuple(order), blocks.last, blocks.is_hot)

    @property
    def is_split(self) -> bool:
        """Whether any group has more than one block."""
        return self.last_block > 0

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK_COLUMN]

    @property
    def block_window(self) -> WindowSpec:
        """The ordered window over one block."""
        return self._window(self.block_keys, self.order)

    @property
    def split_rows(self) -> DataFrame:
        """The rows of the groups that have more than one block."""
        return self.rows.where(self.is_hot)

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the padding flag."""
        return [column for column in self.rows.columns if column != _COPY_COLUMN]

    @property
    def is_copy(self) -> Column:
        """Whether a row is part of the padding."""
        return F.isnotnull(_COPY_COLUMN) if self.padding else F.lit(False)

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        """Add or replace columns other than the key and sort columns."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def where(self, condition: Column) -> Series:
        """Filter rows by a condition, preserving their block assignments."""
        return replace(self, rows=self.rows.where(condition))

    def materialized(self) -> Series:
        """Return the series with its rows materialized to avoid recomputation."""
        return replace(self, rows=materialize(self.rows))

    def spread(self, total: int) -> Series:
        """Repartition about ``total`` rows by block into tasks of bounded size."""
        # Spark drops a constant block number from a window, which would cause an extra shuffle.
        keys = self.keys if self.keys and not self.is_split else self.block_keys
        return replace(self, rows=repartition_by_row_count(self.rows, keys, total))

    def reversed(self) -> Series:
        """Return the series with its sort direction reversed."""
        return replace(self, backwards=not self.backwards)

    def scan(self, scans: Mapping[str, Scan]) -> Series:
        """Add or replace a column for each scan, as if every group were one window."""
        return self.scanner(scans)(self)

    def scanner(self, scans: Mapping[str, Scan]) -> Callable[[Series], Series]:
        """Return ``scan`` as a function, so several subsets of these blocks share its cost."""
        block_exprs = {
            name: scan.within(self.block_window) for name, scan in scans.items()
        }
        if not self.is_split:
            return lambda series: series.with_columns(block_exprs)

        carry_cols = {name: f"_carried_{name}" for name in scans}
        group_window = self._window(self.keys, [BLOCK_COLUMN])
        # Safe to broadcast: one row per block, and the number of blocks is bounded.
        carry_df = materialize(
            self.split_rows.groupBy(self.block_keys)
            .agg(
                *(s.summary(self._first, self._last).alias(n) for n, s in scans.items())
            )
            .select(
                *self.block_keys,
                *(
                    s.across(n, group_window).alias(carry_cols[n])
                    for n, s in scans.items()
                ),
            )
        )
        merge_exprs = {
            name: scan.merge(name, carry_cols[name]) for name, scan in scans.items()
        }

        def apply_scans(series: Series) -> Series:
            rows = series.rows.withColumns(block_exprs)
            rows = rows.join(F.broadcast(carry_df), self.block_keys, "left")
            return replace(
                series, rows=rows.withColumns(merge_exprs).drop(*carry_cols.values())
            )

        return apply_scans

    def padded(
        self, depth: int, source: Series, counting: Column | None = None
    ) -> Series:
        """Pad each block with copies of the preceding ``depth`` rows from ``source``.

        Padding before the first window lets a later ``look_back`` reuse that window's shuffle.
        """
        if not self.is_split or not depth:
            return self
        copies = materialize(
            source._copies(depth, F.lit(True) if counting is None else counting)
        )
        padding_df = copies.select(*self.rows.columns, F.lit(True).alias(_COPY_COLUMN))
        return replace(
            self, rows=self.rows.unionByName(padding_df, True), padding=depth
        )

    def look_back(
        self,
        depth: int,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        counting: Column | None = None,
    ) -> Series:
        """Add window columns that read at most ``depth`` preceding rows.

        If the ``counting`` predicate is given, only matching rows count towards the depth, and the
        columns must ignore all other preceding rows.
        """
        if 0 < self.padding < depth:
            raise ValueError(
                f"the series is padded for {self.padding} earlier rows, not {depth}"
            )
        padded = self if self.padding else self.padded(depth, self, counting)
        rows = padded.rows.withColumns(dict(columns(self.block_window)))
        return replace(
            self, rows=rows.where(~padded.is_copy).drop(_COPY_COLUMN), padding=0
        )

    def _copies(self, depth: int, counting: Column) -> DataFrame:
        """Return the last ``depth`` matching rows before each block, reassigned to that block."""
        reverse_order = self.reversed()._sorted(self.order)
        tail_window = Window.partitionBy(self.block_keys).orderBy(
            F.desc("_counts"), *reverse_order
        )
        tails_df = (
            self.split_rows.withColumn("_counts", counting)
            .withColumn("_place", F.row_number().over(tail_window))
            .where(F.col("_place") <= depth)
        )
        # Blocks may have fewer than `depth` rows, so several later blocks can need the same row.
        group_window = self._window(self.keys, self.order)
        last_target_block = F.coalesce(
            F.lead(BLOCK_COLUMN, depth).over(group_window), "_final"
        )
        next_block = F.col(BLOCK_COLUMN) + (-1 if self.backwards else 1)
        return (
            tails_df.withColumn(
                "_final", F.last(BLOCK_COLUMN).over(unbounded_frame(group_window))
            )
            .where("_counts")
            .withColumn("_reach", last_target_block)
            .where(F.col("_reach") != F.col(BLOCK_COLUMN))
            .withColumn(BLOCK_COLUMN, F.explode(F.sequence(next_block, "_reach")))
            .drop("_counts", "_place", "_final", "_reach")
        )

    def _sorted(self, order: Sequence[str]) -> list[Column]:
        return [
            F.desc_nulls_first(c) if self.backwards else F.asc_nulls_last(c)
            for c in order
        ]

    def _window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*self._sorted(order))

    def _first(self, column: str) -> Column:
        return self._known_at(F.max_by if self.backwards else F.min_by, column)

    def _last(self, column: str) -> Column:
        return self._known_at(F.min_by if self.backwards else F.max_by, column)

    def _known_at(
        self, agg_func: Callable[[str, Column], Column], column: str
    ) -> Column:
        return agg_func(column, F.when(F.isnotnull(column), sort_key(self.order)))


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group."""
    return _limit_per_group(rows, keys, order, count, backwards=False)


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows of each group."""
    return _limit_per_group(rows, keys, order, count, backwards=True)


def _limit_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    backwards: bool,
) -> DataFrame:
    # Spark applies a small limit in every task before the shuffle, so hot groups need no blocks.
    if count <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        direction = F.desc_nulls_first if backwards else F.asc_nulls_last
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        ranked_df = rows.withColumn("_place", F.row_number().over(window))
    else:
        series = replace(Series.of(rows, keys, order), backwards=backwards)
        ranked_df = series.scan({"_place": row_position()}).rows
    return ranked_df.where(F.col("_place") <= count).select(rows.columns)
