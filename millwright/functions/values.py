"""Column expressions for missing values, valid labels and alerts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_THRESHOLD = 0.5


def _is_finite(column: str) -> str:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return f"abs(double({column})) < double('Infinity')"


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(f"IF({_is_finite(column)}, double({column}), NULL)")


def finite_or_null_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its ``finite_or_null`` expression, for use with ``withColumns``."""
    return {column: finite_or_null(column) for column in columns}


def all_finite(columns: Iterable[str]) -> Column:
    """Return true where none of the columns is null, NaN or infinite."""
    return F.expr(" AND ".join(_is_finite(column) for column in columns))


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_labelled(label_column: str) -> Column:
    """Return true for labels 0 and 1, and false for anything else, including null."""
    return F.expr(f"{label_column} IS NOT NULL AND {label_column} IN (0, 1)")


def is_alert(probability_column: str) -> Column:
    """Return true where the failure probability is strictly above ``ALERT_THRESHOLD``."""
    return F.col(probability_column) > ALERT_THRESHOLD


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
