"""Feature engineering: calendar fields, rolling statistics and lags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import calendar_fields
from millwright.functions.values import (
    all_finite,
    is_labelled,
    finite_or_null,
    all_not_null,
)
from millwright.operators.impute import impute
from millwright.operators.rolling import add_history_features
from millwright.operators.series import Series, first_rows
from millwright.operators.skew import join_lookup
from millwright.sources.scratch import materialize
from millwright.spec import (
    ROLLING_STATISTICS,
    FeatureSpec,
    lag_name,
    require_features,
    rolling_name,
)

DROP_REASONS = ("no_machine", "no_time", "unlabelled", "incomplete")


def add_constant_history(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add rolling and lag features, assuming each signal is constant at its current value."""
    history_exprs = {}
    for signal in spec.signals:
        current = F.col(signal)
        history_exprs |= {
            rolling_name(signal, statistic): current for statistic in ROLLING_STATISTICS
        }
        history_exprs |= {lag_name(signal, lag): current for lag in spec.lags}
        history_exprs[rolling_name(signal, "std")] = F.lit(0.0)
    return df.withColumns(history_exprs)


def align_features(
    df: DataFrame, spec: FeatureSpec, *leading_columns: str
) -> DataFrame:
    """Select ``leading_columns``, then the features in training order; raise if any is missing."""
    require_features(df, spec.features)
    return df.selectExpr(*leading_columns, *spec.features)


def build_point_features(
    df: DataFrame, spec: FeatureSpec, *leading_columns: str
) -> DataFrame:
    """Build all features from each reading alone, for scoring without historical data."""
    df = spec.adopt(df)
    require_features(df, spec.signals)
    dated_df = df.withColumns(calendar_fields(spec.time))
    return align_features(add_constant_history(dated_df, spec), spec, *leading_columns)


def drop_incomplete(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Drop imputed readings with no timestamp or incomplete history (a machine's warm-up rows)."""
    # In an imputed series, the largest lag is the last feature to become non-null.
    lag_columns = [lag_name(signal, spec.warm_up) for signal in spec.signals]
    required_columns = (
        lag_columns
        if spec.lags
        else [rolling_name(signal, "std") for signal in spec.signals]
    )
    return df.where(all_not_null(spec.time, *required_columns))


def build_scorable_features(
    imputed: Series, spec: FeatureSpec, *extra_columns: str
) -> DataFrame:
    """Return row keys, features and ``extra_columns`` for imputed rows with complete features."""
    df = drop_incomplete(add_history_features(imputed, spec), spec).withColumns(
        calendar_fields(spec.time)
    )
    return df.selectExpr(*spec.ids, spec.time, *spec.features, *extra_columns)


def build_labelled_features(
    imputed: Series, spec: FeatureSpec, *extra_columns: str
) -> DataFrame:
    """Return scorable features for labelled rows. Unlabelled rows still contribute to history."""
    return build_scorable_features(imputed, spec, spec.label, *extra_columns).where(
        is_labelled(spec.label)
    )


def training_features(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build the training table: impute raw readings, derive features and drop incomplete rows."""
    return build_labelled_features(impute(readings, spec, spec.look_back), spec)


def select_training_rows(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the training table's row keys, text columns and label without computing features."""
    return _assign_drop_reasons(readings, spec).where("cause IS NULL").drop("cause")


def drop_audit(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row of counts: rows read, dropped (by first reason) and kept for training."""
    return _assign_drop_reasons(readings, spec).agg(
        F.count("*").alias("rows_read"),
        *(
            F.count_if(F.col("cause") == reason).alias(reason)
            for reason in DROP_REASONS
        ),
        F.count_if(F.isnull("cause")).alias("rows_kept"),
    )


def _assign_drop_reasons(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return row keys, text columns, label and drop reason (``cause``, null for retained rows)."""
    readings = spec.adopt(readings)
    keyed_df = readings.where(all_not_null(spec.key))
    warm_up_df = first_rows(keyed_df, [spec.key], spec.order, spec.warm_up).select(
        *spec.ids
    )
    flagged_df = join_lookup(
        readings.select(*spec.row_keys, *spec.texts, spec.label),
        materialize(warm_up_df).withColumn("_warming_up", F.lit(True)),
        spec.ids,
        "left",
    )
    is_incomplete = F.col("_warming_up") if _can_impute(keyed_df, spec) else F.lit(True)
    drop_reason = (
        F.when(F.isnull(spec.key), "no_machine")
        .when(F.isnull(spec.time), "no_time")
        .when(~is_labelled(spec.label), "unlabelled")
        .when(is_incomplete, "incomplete")
    )
    return flagged_df.withColumn("cause", drop_reason).drop("_warming_up")


def _can_impute(readings: DataFrame, spec: FeatureSpec) -> bool:
    """Check that every signal has a finite value. Any complete reading avoids a full scan."""
    if not readings.where(all_finite(spec.signals)).isEmpty():
        return True
    return all(
        readings.agg(
            *(F.count(finite_or_null(signal)) for signal in spec.signals)
        ).first()
    )
