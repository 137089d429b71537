"""Query plans for data cleaning and feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.clock import calendar_fields
from millwright.functions.values import finite_or_null_columns
from millwright.jobs import feature_refresh, feature_table
from millwright.operators import features, impute
from millwright.operators.lookup_history import with_stored_history
from millwright.operators.series import Series
from millwright.plans import inputs
from millwright.sources.requests import REQUEST_ID
from millwright.sources.scratch import create_scratch_folder
from millwright.sources.store import Store
from millwright.spec import DEFAULT_SPEC


def _read_machine_series(spark: SparkSession, data_folder: str) -> Series:
    return impute.build_machine_series(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def forward_fill_signals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forward-fill missing signals with each machine's last known value, without lookahead."""
    filled_series = impute.forward_fill(
        _read_machine_series(spark, data_folder), DEFAULT_SPEC.signals
    )
    return filled_series.rows.select(*DEFAULT_SPEC.row_keys, *DEFAULT_SPEC.signals)


def backward_fill_signals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backward-fill missing signals with each machine's next known value."""
    filled_series = impute.backward_fill(
        _read_machine_series(spark, data_folder), DEFAULT_SPEC.signals
    )
    return filled_series.rows.select(*DEFAULT_SPEC.row_keys, *DEFAULT_SPEC.signals)


def mean_fill_signals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Impute missing signals with their global mean, which requires no machine ID or timestamp."""
    readings_df = inputs.readings(spark, data_folder)
    cleaned_df = readings_df.withColumns(finite_or_null_columns(DEFAULT_SPEC.signals))
    filled_df = impute.mean_fill(cleaned_df, DEFAULT_SPEC.signals)
    return filled_df.select(
        *DEFAULT_SPEC.row_keys, *DEFAULT_SPEC.signals, "mean_filled"
    )


def impute_readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return imputed readings with counts of forward-, backward- and mean-filled values."""
    imputed_df = impute.impute(inputs.readings(spark, data_folder), DEFAULT_SPEC).rows
    return imputed_df.select(
        *DEFAULT_SPEC.row_keys,
        *DEFAULT_SPEC.signals,
        DEFAULT_SPEC.label,
        *impute.FILL_COUNT_COLUMNS
    )


def null_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count missing values per column, before and after imputation."""
    return impute.profile_nulls(inputs.readings(spark, data_folder), DEFAULT_SPEC)


def drop_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the readings excluded from the training table, by drop reason."""
    return features.drop_audit(inputs.readings(spark, data_folder), DEFAULT_SPEC)


def calendar_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract the wall-clock hour, weekday and month of each reading."""
    readings_df = inputs.readings(spark, data_folder)
    return readings_df.select(*DEFAULT_SPEC.row_keys).withColumns(
        calendar_fields(DEFAULT_SPEC.time)
    )


def unfilled_history_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute rolling and lag features without imputation, keeping nulls and initial readings."""
    history_df = features.add_history_features(
        _read_machine_series(spark, data_folder), DEFAULT_SPEC
    )
    return history_df.select(*DEFAULT_SPEC.row_keys, *DEFAULT_SPEC.history_features)


def training_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the training table: imputed signals, calendar, rolling and lag features, and label."""
    readings_df = inputs.readings(spark, data_folder)
    store = feature_table.write_features(
        readings_df, create_scratch_folder(spark, "features")
    )
    return feature_table.read_features(store)


def refresh_training_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Refresh the training table incrementally, with one batch per arrival month."""
    readings_df = inputs.readings(spark, data_folder)
    store = Store(spark, create_scratch_folder(spark, "features"))
    feature_refresh.refresh_monthly(store, readings_df)
    return feature_table.read_features(store)


def open_schema_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the training table for the extended schema, handling each column by its data type."""
    readings_df, spec = inputs.extended_readings(spark, data_folder)
    return spec.restore(features.training_features(readings_df, spec))


def request_point_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build model features for each valid request, using only that request's values."""
    return features.build_point_features(
        inputs.load_typed_requests(spark, data_folder), DEFAULT_SPEC, REQUEST_ID
    )


def request_history_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute rolling and lag features for each valid request from its machine's recent history."""
    readings_df = inputs.readings(spark, data_folder)
    return with_stored_history(
        inputs.load_typed_requests(spark, data_folder), readings_df, DEFAULT_SPEC
    )
