"""Exploratory queries for signal distributions, time-series trends and machine failures."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import correlation, distributions, reliability, temporal
from millwright.operators.features import training_features
from millwright.plans import inputs
from millwright.spec import SENSOR_COLUMNS, DEFAULT_SPEC


def signal_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize each signal, with exact quartiles, for failing, healthy and unlabelled rows."""
    return distributions.summarize_signals(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def signal_histograms(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a 50-bin histogram of each signal, with the failure rate per bin."""
    return distributions.compute_signal_histograms(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def signal_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Detect signal outliers relative to each machine's typical range."""
    return distributions.signal_outliers(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def approx_signal_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each machine's normal range per signal using approximate percentiles."""
    return distributions.compute_percentile_bands(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def request_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure each signal's daily drift in the requests relative to the stored readings."""
    requests = inputs.load_typed_requests(spark, data_folder)
    return distributions.compute_daily_drift(
        inputs.readings(spark, data_folder), requests, DEFAULT_SPEC
    )


def feature_correlations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Correlate all numeric training features with each other and with the label."""
    features = training_features(inputs.readings(spark, data_folder), DEFAULT_SPEC)
    return correlation.compute_feature_correlations(features, DEFAULT_SPEC)


def signal_autocorrelation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each signal's autocorrelation at lags of 1 to 20 readings."""
    return correlation.compute_autocorrelation(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def stuck_sensor_runs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find runs of five or more readings in which a sensor's value is constant or missing."""
    return temporal.detect_stuck_sensors(
        inputs.readings(spark, data_folder), DEFAULT_SPEC, SENSOR_COLUMNS
    )


def resample_ten_minutes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Resample each machine's signals to a regular ten-minute grid."""
    return temporal.resample(inputs.readings(spark, data_folder), DEFAULT_SPEC)


def time_window_statistics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute rolling statistics over the past hour instead of the past ten readings."""
    return temporal.compute_hourly_statistics(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def smoothed_signal_trends(spark: SparkSession, data_folder: str) -> DataFrame:
    """Exponentially smooth every signal over each machine's whole series."""
    return temporal.smooth(inputs.readings(spark, data_folder), DEFAULT_SPEC)


def failure_rate_by_calendar(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute failure rates by month, weekday and hour, with all subtotals."""
    return reliability.compute_failure_rate_by_calendar(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def failure_episodes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find runs of failing readings, with their start, end and recovery."""
    return reliability.find_failure_episodes(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def machine_reliability(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each machine's failure rate, mean time between failures and mean time to recovery."""
    return reliability.compute_machine_reliability(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def weibull_life_fit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a Weibull lifetime model per machine to distinguish wear-out from random failure."""
    return reliability.fit_weibull_lifetimes(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )


def failure_horizon_labels(spark: SparkSession, data_folder: str) -> DataFrame:
    """Label each healthy reading with the number of readings until its machine's next failure."""
    horizon = reliability.with_failure_horizon(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )
    target_cols = ("readings_to_failure", "next_failure_ts", "fails_soon")
    return horizon.select(
        *DEFAULT_SPEC.ids, DEFAULT_SPEC.key, DEFAULT_SPEC.time, *target_cols
    )


def pre_failure_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile signal deviations from each machine's baseline in the ten readings before failure."""
    return reliability.compute_pre_failure_profile(
        inputs.readings(spark, data_folder), DEFAULT_SPEC
    )
