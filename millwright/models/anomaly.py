"""Multivariate anomaly scoring of readings against each machine's baseline signal profile."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.kernels import as_matrix
from millwright.functions.values import all_finite
from millwright.operators.skew import join_lookup
from millwright.spec import FeatureSpec


def _filter_complete_readings(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    return readings.where(F.isnotnull(spec.key) & all_finite(spec.signals))


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the (row, column) indices of a matrix's lower triangle in row-major order."""
    return [(row, column) for row in range(size) for column in range(row + 1)]


def fit_profiles(
    readings: DataFrame, spec: FeatureSpec, min_readings: int = 30, ridge: float = 0.001
) -> DataFrame:
    """Compute the mean and covariance of each machine's complete, healthy (label 0) readings.

    Machines with fewer than ``min_readings`` such readings are omitted. The row with a null machine
    key is the fleet-wide profile. ``ridge`` is added to the variances so that a constant signal
    does not make the covariance singular. ``whitening`` is the lower triangle of the inverse
    Cholesky factor, which maps deviations from ``means`` to uncorrelated, unit-variance components.
    """
    signals = spec.signals
    num_signals = len(spec.signals)
    covariances = [
        F.covar_pop(signals[row], signals[column])
        for row, column in _lower_triangle_indices(num_signals)
    ]
    rows, columns = map(list, zip(*_lower_triangle_indices(num_signals)))

    @F.arrow_udf("array<double>")
    def compute_whitening(packed_covariances: pa.Array) -> pa.Array:
        matrices = np.zeros((len(packed_covariances), num_signals, num_signals))
        matrices[:, rows, columns] = as_matrix(packed_covariances, len(rows))
        inverse_factors = np.linalg.inv(
            np.linalg.cholesky(matrices + ridge * np.eye(num_signals))
        )
        return pa.array(list(inverse_factors[:, rows, columns]), pa.list_(pa.float64()))

    return (
        _filter_complete_readings(readings, spec)
        .where(F.col(spec.label) == 0)
        .rollup(spec.key)
        .agg(
            F.count("*").alias("readings"),
            F.array(*map(F.avg, signals)).alias("means"),
            F.array(*covariances).alias("covariances"),
        )
        .where(F.isnull(spec.key) | (F.col("readings") >= min_readings))
        .withColumn("whitening", compute_whitening("covariances"))
    )


def compute_anomaly_scores(
    readings: DataFrame, profiles: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute the squared Mahalanobis distance of each complete reading from its fitted profile.

    The ``profile`` column indicates whether the machine's profile or the fleet fallback was used.
    """
    profile_columns = ["means", "whitening"]
    machine_profiles = profiles.where(F.isnotnull(spec.key)).select(
        spec.key, *profile_columns
    )
    fleet_profile = profiles.where(F.isnull(spec.key)).select(
        profile_columns
    ).first() or (None, None)
    columns_with_fallback = {
        name: F.coalesce(name, F.lit(values).cast("array<double>"))
        for name, values in zip(profile_columns, fleet_profile)
    }
    whitened_terms = [[] for _ in spec.signals]
    for flat_index, (row, column) in enumerate(
        _lower_triangle_indices(len(spec.signals))
    ):
        whitened_terms[row].append(f"whitening[{flat_index}] * _gap_{column}")
    return (
        join_lookup(
            _filter_complete_readings(readings, spec),
            machine_profiles,
            [spec.key],
            "left",
        )
        .withColumns(
            {
                "profile": F.expr("IF(means IS NULL, 'fleet', 'machine')"),
                **columns_with_fallback,
            }
        )
        .selectExpr(
            "*", *(f"{s} - means[{i}] AS _gap_{i}" for i, s in enumerate(spec.signals))
        )
        .selectExpr(
            *spec.ids,
            spec.key,
            "profile",
            " + ".join(f"pow({' + '.join(terms)}, 2)" for terms in whitened_terms)
            + " AS anomaly_score",
        )
    )
