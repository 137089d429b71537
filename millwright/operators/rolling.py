"""Rolling statistics and lags over a fixed number of readings."""

from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.codegen import with_many_columns
from millwright.operators.series import Series
from millwright.spec import ROLLING_STATISTICS, FeatureSpec, lag_name, rolling_name

# Beyond this many readings, one column per lag would make the query plan too large.
_MAX_UNROLLED_WINDOW = 32


def add_history_features(
    series: Series, spec: FeatureSpec, only: Column | None = None
) -> DataFrame:
    """Add each signal's rolling statistics, lags and non-null count over the window frame.

    Frames are row-based rather than time-based, may be partial, and ignore nulls. If ``only`` is
    given, only rows matching that condition are used as history.

    Spark recomputes a sliding frame's aggregate for every row, one row at a time. For short frames
    it is about three times as fast to fetch earlier values as lags and sum them in a projection.
    """
    if only is not None:
        features_df = _add_rolling_stats_from_lags(
            _with_filtered_lags(series, spec, only), spec
        )
    elif spec.look_back <= _MAX_UNROLLED_WINDOW:
        features_df = _add_rolling_stats_from_lags(_with_lags(series, spec), spec)
    else:
        features_df = _add_history_from_window(series, spec)
    size_cols = map(frame_size_name, spec.signals)
    return features_df.selectExpr(*series.columns, *spec.history_features, *size_cols)


def frame_size_name(signal: str) -> str:
    """Return the name of the non-null count column that ``add_history_features`` adds for a signal."""
    return f"_size_{signal}"


def _add_history_from_window(series: Series, spec: FeatureSpec) -> DataFrame:
    def build_history_exprs(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - spec.window, 0)
        columns = {}
        for signal in spec.signals:
            minimum = F.min(signal).over(frame)
            maximum = F.max(signal).over(frame)
            mean = F.when(minimum < maximum, F.avg(signal).over(frame)).otherwise(
                minimum
            )
            stats = zip(
                ROLLING_STATISTICS,
                (mean, F.stddev_samp(signal).over(frame), minimum, maximum),
            )
            columns |= {
                rolling_name(signal, statistic): value for statistic, value in stats
            }
            columns |= {
                lag_name(signal, k): F.lag(signal, k).over(window) for k in spec.lags
            }
            columns[frame_size_name(signal)] = F.count(signal).over(frame)
        return columns

    return series.look_back(spec.look_back, build_history_exprs).rows


def _with_lags(series: Series, spec: FeatureSpec) -> DataFrame:
    signal_offsets = list(product(spec.signals, range(1, spec.look_back + 1)))

    def build_lag_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            lag_name(signal, k): F.lag(signal, k).over(window)
            for signal, k in signal_offsets
        }

    return series.look_back(spec.look_back, build_lag_exprs).rows


def _with_filtered_lags(series: Series, spec: FeatureSpec, only: Column) -> DataFrame:
    """Add lags over rows matching ``only``. Each lag rescans the window, so signals share a struct."""
    offsets = range(1, spec.look_back + 1)

    def build_lag_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            f"_past_{k}": F.expr(f"lag(_past, {k}) IGNORE NULLS").over(window)
            for k in offsets
        }

    packed = series.with_columns({"_past": F.when(only, F.struct(*spec.signals))})
    unpack_exprs = (
        f"_past_{k}.{s} AS {lag_name(s, k)}" for s, k in product(spec.signals, offsets)
    )
    return packed.look_back(spec.look_back, build_lag_exprs, only).rows.selectExpr(
        "*", *unpack_exprs
    )


def _add_rolling_stats_from_lags(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    for build_exprs in (_frame_aggregate_exprs, _frame_moment_exprs):
        columns = {
            n: F.expr(sql)
            for s in spec.signals
            for n, sql in build_exprs(s, spec.window).items()
        }
        df = with_many_columns(df, columns)
    return df


def _frame_columns(signal: str, window: int) -> list[str]:
    return [signal, *(lag_name(signal, offset) for offset in range(1, window))]


def _frame_aggregate_exprs(signal: str, window: int) -> dict[str, str]:
    columns = _frame_columns(signal, window)
    count_sql = " + ".join(f"double({column} IS NOT NULL)" for column in columns)
    sum_sql = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    return {
        rolling_name(signal, "min"): f"least({', '.join(columns)})",
        rolling_name(signal, "max"): f"greatest({', '.join(columns)})",
        frame_size_name(signal): count_sql,
        f"_average_{signal}": f"try_divide({sum_sql}, {count_sql})",
    }


def _frame_moment_exprs(signal: str, window: int) -> dict[str, str]:
    mean_col, std_col, min_col, max_col = (
        rolling_name(signal, statistic) for statistic in ROLLING_STATISTICS
    )
    size_col = frame_size_name(signal)
    avg_col = f"_average_{signal}"
    deviations = (
        f"({column} - {avg_col})" for column in _frame_columns(signal, window)
    )
    sum_squares = " + ".join(
        f"coalesce({deviation} * {deviation}, 0D)" for deviation in deviations
    )
    # Summing identical values introduces floating-point error, which a scaler would amplify.
    return {
        mean_col: f"IF({min_col} < {max_col}, {avg_col}, {min_col})",
        std_col: f"IF({min_col} < {max_col}, sqrt(({sum_squares}) / ({size_col} - 1)), IF({size_col} > 1, 0D, NULL))",
    }
