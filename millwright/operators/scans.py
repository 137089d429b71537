"""Unbounded window functions that ``Series.scan`` can compute block by block."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.functions import moments

Aggregate = Callable[[str | Column], Column]


@dataclass(frozen=True)
class Scan:
    """A window function split into four steps for block-wise evaluation.

    Attributes:
        within: Computes the block-local value, given the window over that block.
        summary: Aggregates a whole block to one value. Receives aggregate functions that return a
            column's first and last non-null value.
        across: Computes a block's carry-in, given the summary column and the window over blocks.
        merge: Computes the final value, given the names of the block-local and carry-in columns.
            The carry-in is null for a group with a single block.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Aggregate, Aggregate], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[str, str], Column]


def frame_through_current_row(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame_before_current_row(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the entire window partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running_aggregate(
    aggregate: Aggregate, value: str | Column, merge: Callable
) -> Scan:
    return Scan(
        within=lambda window: aggregate(value).over(frame_through_current_row(window)),
        summary=lambda first, last: aggregate(value),
        across=lambda summary, blocks: aggregate(summary).over(
            frame_before_current_row(blocks)
        ),
        merge=lambda local, carry: F.coalesce(merge(local, carry), local, carry),
    )


def running_sum(value: str | Column) -> Scan:
    """Compute the cumulative sum up to and including each row."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: F.col(local) + F.col(carry)
    )


def running_max(value: str | Column) -> Scan:
    """Compute the cumulative maximum up to and including each row."""
    return _running_aggregate(F.max, value, F.greatest)


def running_moments(column: str) -> Scan:
    """Apply ``compute_moments`` to a column up to and including each row."""
    return Scan(
        within=lambda window: moments.compute_moments(
            column, lambda agg: agg.over(frame_through_current_row(window))
        ),
        summary=lambda first, last: moments.compute_moments(column),
        across=lambda summary, blocks: moments.merge_moments(
            summary, frame_before_current_row(blocks)
        ),
        merge=moments.merged,
    )


def row_position() -> Scan:
    """Compute the 1-based row number within each group."""
    return running_sum(F.lit(1))


def group_aggregate(aggregate: Aggregate, value: str | Column) -> Scan:
    """Compute ``F.sum``, ``F.min`` or ``F.max`` over the whole group and attach it to every row."""
    return Scan(
        within=lambda window: aggregate(value).over(unbounded_frame(window)),
        summary=lambda first, last: aggregate(value),
        across=lambda summary, blocks: aggregate(summary).over(unbounded_frame(blocks)),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def group_size() -> Scan:
    """Count the rows in each group."""
    return group_aggregate(F.sum, F.lit(1))


def last_non_null(column: str) -> Scan:
    """Forward-fill a column with the last non-null value at or before each row."""
    return Scan(
        within=lambda window: F.last(column, True).over(
            frame_through_current_row(window)
        ),
        summary=lambda first, last: last(column),
        across=lambda summary, blocks: F.last(summary, True).over(
            frame_before_current_row(blocks)
        ),
        merge=F.coalesce,
    )


def first_non_null(column: str) -> Scan:
    """Find the first non-null value in the whole group."""
    return Scan(
        within=lambda window: F.first(column, True).over(unbounded_frame(window)),
        summary=lambda first, last: first(column),
        across=lambda summary, blocks: F.first(summary, True).over(
            unbounded_frame(blocks)
        ),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def previous_non_null(column: str) -> Scan:
    """Find the nearest non-null value strictly before each row."""
    return Scan(
        within=lambda window: F.last(column, True).over(
            frame_before_current_row(window)
        ),
        summary=lambda first, last: last(column),
        across=lambda summary, blocks: F.last(summary, True).over(
            frame_before_current_row(blocks)
        ),
        merge=F.coalesce,
    )


def next_non_null(column: str) -> Scan:
    """Find the nearest non-null value strictly after each row.

    ``lead`` runs in linear time, whereas Spark rescans an unbounded-following frame for every row.
    """
    return Scan(
        within=lambda window: F.expr(f"lead({column}) IGNORE NULLS").over(window),
        summary=lambda first, last: first(column),
        across=lambda summary, blocks: F.expr(f"lead({summary}) IGNORE NULLS").over(
            blocks
        ),
        merge=F.coalesce,
    )
