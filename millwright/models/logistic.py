"""Class-balanced logistic regression, used as an interpretable baseline for the forest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.kernels import as_matrix
from millwright.models.preprocessing import (
    Preprocessor,
    balanced_class_weight,
    require_both_classes,
)
from millwright.sources.scratch import cached
from millwright.spec import FeatureSpec

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


def fit_logistic(
    train_df: DataFrame, spec: FeatureSpec, l2_penalty: float = 0.005
) -> dict[str, float]:
    """Fit the model and return the ``intercept`` and each scaled numeric feature's coefficient.

    Minimises the weighted mean logistic loss plus ``l2_penalty`` times the sum of the squared
    coefficients. Rolling and lag features are nearly collinear, so MLlib's L-BFGS takes a hundred
    or more passes over the data; Newton's method converges to the exact solution in under ten.
    """
    class_counts = require_both_classes(train_df, spec.label, "training")
    scaled_features = Preprocessor.fit(train_df, spec, spec.numeric_features).scaled()
    terms = ["intercept", *scaled_features]
    penalty_matrix = np.diag([0.0, *[2 * l2_penalty] * len(scaled_features)])
    weighted_df = train_df.select(
        F.array(F.lit(1.0), *scaled_features.values()).alias("x"),
        F.col(spec.label).cast("double").alias("y"),
        (
            balanced_class_weight(spec.label, class_counts) / sum(class_counts.values())
        ).alias("weight"),
    )

    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    with cached(weighted_df) as cached_df:
        for _ in range(_MAX_ITERATIONS):
            candidate = coefficients + step
            loss, gradient, hessian = _compute_loss_and_derivatives(
                cached_df, candidate
            )
            loss += candidate @ penalty_matrix @ candidate / 2
            if loss > best_loss + _TOLERANCE**2:
                step = step / 2
                continue
            coefficients, best_loss = candidate, loss
            step = -np.linalg.solve(
                hessian + penalty_matrix, gradient + penalty_matrix @ candidate
            )
            if np.abs(step).max() < _TOLERANCE:
                return dict(zip(terms, (coefficients + step).tolist()))
    raise RuntimeError(
        f"the logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian in one pass, merging partition sums element-wise."""
    size = len(coefficients)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + size + size * size)
        for batch in batches:
            x = as_matrix(batch["x"], size)
            y = batch["y"].to_numpy()
            weight = batch["weight"].to_numpy()
            margin = x @ coefficients
            probability = np.exp(-np.logaddexp(0, -margin))
            sums[0] += weight @ (np.logaddexp(0, margin) - y * margin)
            sums[1 : 1 + size] += (weight * (probability - y)) @ x
            sums[1 + size :] += (
                (x.T * (weight * probability * (1 - probability))) @ x
            ).ravel()
        yield pa.record_batch({"entry": np.arange(len(sums)), "part": sums})

    partial_sums_df = df.mapInArrow(compute_partial_sums, "entry LONG, part DOUBLE")
    sums = np.array(
        [
            total
            for _, total in sorted(
                partial_sums_df.groupBy("entry").sum("part").collect()
            )
        ]
    )
    return sums[0], sums[1 : 1 + size], sums[1 + size :].reshape(size, size)
