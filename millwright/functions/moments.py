"""Mergeable summary statistics (count, mean, variance and range) stored as a struct.

Merging follows Chan, Golub and LeVeque (1979) to avoid catastrophic cancellation in sums of squares.
Fields: ``n``, ``mean``, ``m2`` (the sum of squared deviations), ``low`` and ``high``.
"""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_MOMENT_FIELDS = ("n", "mean", "m2", "low", "high")


def _build_moments_struct(*values: Column) -> Column:
    return F.named_struct(
        *(arg for pair in zip(map(F.lit, _MOMENT_FIELDS), values) for arg in pair)
    )


def compute_moments(
    column: str, over: Callable[[Column], Column] = lambda aggregate: aggregate
) -> Column:
    """Compute moments of non-null values; ``over`` optionally applies a window to each aggregate."""
    n = over(F.count(column))
    m2 = over(F.var_pop(column)) * n
    return _build_moments_struct(
        n, over(F.avg(column)), m2, over(F.min(column)), over(F.max(column))
    )


def merge_moments(column: str, window: WindowSpec) -> Column:
    """Merge all moments structs in a window frame."""
    moments = F.col(column)
    n = F.sum(moments["n"]).over(window)
    reference_mean = F.first(moments["mean"], True).over(window)
    # The first mean is the reference, so its offset is zero even if its own frame excludes it.
    offset = F.coalesce(moments["mean"] - reference_mean, F.lit(0.0))
    mean_offset = F.try_divide(F.sum(moments["n"] * offset).over(window), n)
    m2 = (
        F.sum(moments["m2"] + moments["n"] * offset * offset).over(window)
        - n * mean_offset * mean_offset
    )
    low = F.min(moments["low"]).over(window)
    high = F.max(moments["high"]).over(window)
    return _build_moments_struct(
        F.coalesce(n, F.lit(0)), reference_mean + mean_offset, m2, low, high
    )


def merged(left: str, right: str) -> Column:
    """Merge two moments structs. ``right`` may be null."""
    n = f"({left}.n + {right}.n)"
    delta = f"({right}.mean - {left}.mean)"
    return F.expr(f"""
        CASE WHEN coalesce({right}.n, 0) = 0 THEN {left} WHEN {left}.n = 0 THEN {right}
        ELSE named_struct(
            'n', {n},
            'mean', {left}.mean + {delta} * {right}.n / {n},
            'm2', {left}.m2 + {right}.m2 + {delta} * {delta} * {left}.n * {right}.n / {n},
            'low', least({left}.low, {right}.low),
            'high', greatest({left}.high, {right}.high))
        END""")


def stats_from_moments(column: str) -> dict[str, Column]:
    """Return the mean, sample standard deviation (exactly 0 for constant values), min and max."""
    stddev = f"sqrt(greatest({column}.m2, 0) / ({column}.n - 1))"
    is_constant = f"{column}.low = {column}.high"
    return {
        "mean": F.expr(f"IF({is_constant}, {column}.low, {column}.mean)"),
        "std": F.expr(f"IF({column}.n < 2, NULL, IF({is_constant}, 0D, {stddev}))"),
        "min": F.expr(f"{column}.low"),
        "max": F.expr(f"{column}.high"),
    }
