"""Synthetic telemetry for demos and load tests, with null and outlier injection to test cleaning.

Every random value is derived from a hash of the row's id, so the output is deterministic
regardless of partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.spec import DEFAULT_SPEC, FeatureSpec

# Signal name -> (baseline, uniform noise width, SQL expression for slow drift).
_DEMO_SIGNALS = {
    "sensor_1": (0, 100, "20 * sin(reading_id / 100)"),
    "sensor_2": (20, 50, "15 * cos(reading_id / 50)"),
    "sensor_3": (5, 10, "0"),
    "pressure_setting": (1, 10, "0"),
    "temperature_setting": (150, 30, "0"),
}
_DEMO_FAILURE_RATE = 0.05


def uniform(spec: FeatureSpec, salt: str, seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) for each row, independent across salts."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), *spec.ids))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def generate_synthetic_values(readings: DataFrame, seed: int = 42) -> DataFrame:
    """Generate synthetic signals and labels, keeping each reading's id, timestamp and machine.

    The result has the real table's size and skew but none of its measurements. Its label is
    independent of the signals, so no model should do better than chance on it.
    """
    signals = {
        signal: baseline
        + noise_width * uniform(DEFAULT_SPEC, signal, seed)
        + F.expr(drift)
        for signal, (baseline, noise_width, drift) in _DEMO_SIGNALS.items()
    }
    is_failure = uniform(DEFAULT_SPEC, DEFAULT_SPEC.label, seed) < _DEMO_FAILURE_RATE
    keys_df = readings.select(*DEFAULT_SPEC.row_keys)
    return keys_df.withColumns({**signals, DEFAULT_SPEC.label: is_failure.cast("int")})


def inject_missing(
    readings: DataFrame, spec: FeatureSpec, rate: float = 0.01, seed: int = 42
) -> DataFrame:
    """Set each signal value to null independently with probability ``rate``."""
    masked_signals = {
        s: F.when(uniform(spec, f"gap:{s}", seed) >= rate, F.col(s))
        for s in spec.signals
    }
    return readings.withColumns(masked_signals)


def inject_outliers(
    readings: DataFrame,
    spec: FeatureSpec,
    signal: str = "sensor_1",
    rate: float = 0.005,
    value_range: tuple[float, float] = (200, 700),
    seed: int = 42,
) -> DataFrame:
    """Replace each ``signal`` value with an outlier in ``value_range`` with probability ``rate``."""
    low, high = value_range
    outlier = low + (high - low) * uniform(spec, f"height:{signal}", seed)
    is_outlier = uniform(spec, f"spike:{signal}", seed) < rate
    return readings.withColumn(
        signal, F.when(is_outlier, outlier).otherwise(F.col(signal))
    )


def generate_demo_readings(
    spark: SparkSession, rows: int = 5_000, num_machines: int = 5, seed: int = 42
) -> DataFrame:
    """Generate a reading every ten minutes from a random machine, with nulls and outliers."""
    machine_number = (
        F.floor(uniform(DEFAULT_SPEC, DEFAULT_SPEC.key, seed) * num_machines) + 1
    )
    keys_df = (
        spark.range(rows)
        .toDF("reading_id")
        .withColumn(
            "ts",
            F.expr("TIMESTAMP_NTZ '2023-01-01' + INTERVAL 10 MINUTES * reading_id"),
        )
        .withColumn("machine_id", F.format_string("M%d", machine_number))
    )
    with_nulls_df = inject_missing(
        generate_synthetic_values(keys_df, seed), DEFAULT_SPEC, seed=seed
    )
    return inject_outliers(with_nulls_df, DEFAULT_SPEC, seed=seed)
