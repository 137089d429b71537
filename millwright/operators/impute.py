"""Missing value imputation for each machine's time series."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import finite_or_null_columns
from millwright.operators import scans
from millwright.operators.series import BLOCK_COLUMN, Series
from millwright.spec import FeatureSpec

FILL_COUNT_COLUMNS = ("forward_filled", "backward_filled", "mean_filled")


def build_machine_series(readings: DataFrame, spec: FeatureSpec) -> Series:
    """Build per-machine series ordered by time (nulls last), with non-finite values set to null.

    Readings with a null machine key and columns with no role in the spec are dropped.
    """
    spec_columns = {*spec.row_keys, *spec.features, spec.label}
    readings = spec.adopt(readings)
    cleaned_df = (
        readings.where(F.isnotnull(spec.key))
        .select(*(column for column in readings.columns if column in spec_columns))
        .withColumns(finite_or_null_columns(spec.measured))
    )
    return Series.of(cleaned_df, [spec.key], spec.order)


def build_timestamped_series(readings: DataFrame, spec: FeatureSpec) -> Series:
    """Apply ``build_machine_series`` to the readings with a non-null timestamp."""
    return build_machine_series(readings.where(F.isnotnull(spec.time)), spec)


def forward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Fill nulls with the previous non-null value, with no limit on distance."""
    return series.scan({column: scans.last_non_null(column) for column in columns})


def backward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Fill nulls with the next non-null value, with no limit on distance."""
    with_next_values = series.scan(
        {f"_next_{column}": scans.next_non_null(column) for column in columns}
    )
    filled_df = with_next_values.rows.withColumns(
        {c: F.coalesce(c, f"_next_{c}") for c in columns}
    )
    return replace(series, rows=filled_df.select(series.rows.columns))


def mean_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean and record the number filled per row in ``mean_filled``.

    All-null columns are left unchanged.
    """
    means = df.agg(*(F.avg(column) for column in columns)).first()
    fill_values = {
        column: mean for column, mean in zip(columns, means) if mean is not None
    }
    fill_exprs = {
        column: F.coalesce(column, F.lit(mean)) for column, mean in fill_values.items()
    }
    return df.withColumns(
        {
            **fill_exprs,
            "mean_filled": _count_matching_columns("{0} IS NULL", list(fill_values)),
        }
    )


def impute(readings: DataFrame, spec: FeatureSpec, look_back: int = 0) -> Series:
    """Impute by forward fill, then backward fill, then the global mean of the filled values.

    ``FILL_COUNT_COLUMNS`` record how many values each method filled per row. The last two methods
    use future data; use ``forward_fill`` alone where look-ahead leakage is not acceptable.

    The readings are shuffled once. If a ``Series.look_back`` call follows, pass its depth as
    ``look_back`` so that it reuses the same shuffle.
    """
    series, columns = build_machine_series(readings, spec), spec.measured
    boundaries = (
        _get_block_boundary_rows(series, columns, look_back)
        if series.is_split and look_back
        else series
    )
    # Forward fill leaves only leading nulls, so backward fill can use the first non-null value.
    add_fill_values = boundaries.scanner(
        {f"_last_{column}": scans.last_non_null(column) for column in columns}
        | {f"_first_{column}": scans.first_non_null(column) for column in columns}
    )
    fill_exprs = {
        column: F.coalesce(f"_last_{column}", f"_first_{column}") for column in columns
    } | {
        "forward_filled": _count_matching_columns(
            "{0} IS NULL AND _last_{0} IS NOT NULL", columns
        ),
        "backward_filled": _count_matching_columns(
            "_last_{0} IS NULL AND _first_{0} IS NOT NULL", columns
        ),
    }
    if series.is_split:
        series = series.padded(
            look_back, add_fill_values(boundaries).with_columns(fill_exprs)
        )
    filled_df = add_fill_values(series).rows.withColumns(fill_exprs)

    # Count the other columns too, so both branches have the same shuffle and Spark reuses it.
    means = [
        F.avg(F.when(~series.is_copy, F.col(column))).alias(column)
        for column in columns
    ]
    other_counts = [
        F.count(column) for column in series.rows.columns if column not in columns
    ]
    imputed_df = filled_df.withColumn(
        "_means", filled_df.agg(F.struct(*means, *other_counts)).scalar()
    )
    imputed_df = imputed_df.withColumns(
        {column: F.coalesce(column, f"_means.{column}") for column in columns}
        | {
            "mean_filled": _count_matching_columns(
                "{0} IS NULL AND _means.{0} IS NOT NULL", columns
            )
        }
    )
    return replace(
        series, rows=imputed_df.select(*series.rows.columns, *FILL_COUNT_COLUMNS)
    )


def _get_block_boundary_rows(
    series: Series, columns: Sequence[str], depth: int
) -> Series:
    """Extract the rows needed across block boundaries of a split series in a single pass.

    Returns each block's last ``depth`` rows and each column's first non-null row, forward-filled
    within the block. Imputing this subset gives the same values as imputing the full series.
    """
    window = series.block_window
    is_boundary = F.isnull(F.lead(BLOCK_COLUMN, depth).over(window))
    for column in columns:
        is_boundary |= F.isnotnull(column) & (
            F.count(column).over(scans.frame_through_current_row(window)) == 1
        )
    fill_exprs = {
        column: scans.last_non_null(column).within(window) for column in columns
    }
    flagged_df = series.split_rows.withColumns(fill_exprs | {"_is_edge": is_boundary})
    return replace(
        series, rows=flagged_df.where("_is_edge").drop("_is_edge")
    ).materialized()


def _count_matching_columns(condition: str, columns: Sequence[str]) -> Column:
    """Count the columns per row that match a SQL condition, where ``{0}`` is the column name."""
    return F.expr(" + ".join(["0", *(f"int({condition.format(c)})" for c in columns)]))


def profile_nulls(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return row and missing value counts per column, before and after ``impute``.

    One non-null value in any series is enough to fill a whole column, so the counts come from a
    single aggregation without running the imputation.
    """
    columns = [
        spec.time,
        spec.key,
        *spec.measured,
        *spec.texts,
        *spec.flags,
        spec.label,
    ]
    rows_after = f"count({spec.key})"

    def build_profile_sql(column: str) -> str:
        null_count = f"count_if({spec.key} IS NOT NULL AND {column} IS NULL)"
        missing_after = (
            f"IF({null_count} = {rows_after}, {null_count}, 0)"
            if column in spec.measured
            else null_count
        )
        return f"""struct('{column}' AS column_name,
                          count(*) AS rows_before, count_if({column} IS NULL) AS missing_before,
                          {rows_after} AS rows_after, {missing_after} AS missing_after)"""

    profiles = F.expr(f"array({', '.join(map(build_profile_sql, columns))})").alias(
        "profiles"
    )
    cleaned_df = spec.adopt(readings).withColumns(finite_or_null_columns(spec.measured))
    return cleaned_df.agg(profiles).select(F.inline("profiles"))
