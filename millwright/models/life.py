"""Remaining useful life, in readings, modelled by ridge regression with per-machine offsets.

Fitting needs only sums, so it scans the data three times and holds no rows in memory, regardless
of history length or fleet size. Eliminating the machine indicators from the normal equations
reduces the linear system to the size of the numeric feature set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.codegen import with_many_columns
from millwright.functions.kernels import as_matrix
from millwright.models.preprocessing import Preprocessor
from millwright.operators.skew import join_lookup
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, Store
from millwright.spec import FeatureSpec, require_features

# Clip scaled features to this many standard deviations so outliers cannot dominate a linear model.
_MAX_Z_SCORE = 3.0


@dataclass(frozen=True)
class LifeRegressor:
    """A linear model for a count target of at least 1, log-transformed to compress its long tail.

    Attributes:
        coefficients: The intercept, followed by one coefficient per scaled numeric feature.
        offsets: The additive ``_offset`` of each machine seen in training, kept as a DataFrame.
    """

    spec: FeatureSpec
    preprocessor: Preprocessor
    coefficients: list[float]
    offsets: DataFrame

    kind = "life_regressor"

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: FeatureSpec,
        target: str,
        l2_penalty: float = 100.0,
    ) -> LifeRegressor:
        """Fit a model of ``target``, which must not be null, on the numeric features and machine key.

        Minimises the sum of squared errors plus ``l2_penalty`` times the squared coefficients and
        offsets, so a machine needs about that many rows to carry the same weight as the fleet.
        """
        if train_df.isEmpty():
            raise ValueError(f"no training row has a known {target}")
        preprocessor = Preprocessor.fit(train_df, spec, spec.numeric_features)
        terms = {
            f"_x{i}": term
            for i, term in enumerate(
                [*_build_regression_terms(preprocessor), F.ln(target)]
            )
        }
        terms_df = with_many_columns(train_df, terms)
        machine_sums_df = materialize(
            terms_df.groupBy(spec.key).agg(F.array(*map(F.sum, terms)).alias("x"))
        )
        shrinkage = 1 / (F.col("x")[0] + l2_penalty)

        weighted_df = terms_df.select(F.array(*terms), F.lit(1.0)).union(
            machine_sums_df.select("x", -shrinkage)
        )
        gram_matrix = _compute_weighted_gram_matrix(
            weighted_df.toDF("x", "weight"), len(terms)
        )
        penalty_matrix = np.diag([0.0, *[l2_penalty] * (len(terms) - 2)])
        coefficients = np.linalg.solve(
            gram_matrix[:-1, :-1] + penalty_matrix, gram_matrix[:-1, -1]
        ).tolist()
        residual = -_dot(F.col("x"), [*coefficients, -1.0])
        offsets_df = machine_sums_df.select(
            spec.key, (residual * shrinkage).alias("_offset")
        )
        return cls(spec, preprocessor, coefficients, offsets_df)

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score feature rows and return ``keep_cols`` plus ``predicted_readings``."""
        df = self.spec.adopt(df)
        require_features(df, [*self.preprocessor.inputs, self.spec.key])
        fleet_log_prediction = _dot(
            F.array(*_build_regression_terms(self.preprocessor)), self.coefficients
        )
        prediction = F.greatest(
            F.exp(fleet_log_prediction + F.coalesce("_offset", F.lit(0.0))), F.lit(1.0)
        )
        joined_df = join_lookup(df, self.offsets, [self.spec.key], "left")
        return joined_df.select(*keep_cols, prediction.alias("predicted_readings"))

    def save(self, draft: Draft) -> None:
        """Write the preprocessor, coefficients, offsets and feature spec to a store draft."""
        self.preprocessor.save(draft)
        draft.replace("offsets", self.offsets)
        spec = self.spec.to_dict()
        draft.notes["model"] = {
            "kind": self.kind,
            "spec": spec,
            "coefficients": self.coefficients,
        }

    @classmethod
    def load(cls, store: Store) -> LifeRegressor:
        """Load a model written by ``save``."""
        metadata = store.notes["model"]
        spec = FeatureSpec.from_dict(metadata["spec"])
        return cls(
            spec,
            Preprocessor.load(store),
            metadata["coefficients"],
            store.read("offsets"),
        )


def _build_regression_terms(preprocessor: Preprocessor) -> list[Column]:
    limit = F.lit(_MAX_Z_SCORE)
    scaled_features = preprocessor.scaled().values()
    return [
        F.lit(1.0),
        *(F.least(F.greatest(value, -limit), limit) for value in scaled_features),
    ]


def _dot(values: Column, weights: list[float]) -> Column:
    products = F.zip_with(values, F.lit(weights), lambda value, weight: value * weight)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _compute_weighted_gram_matrix(df: DataFrame, size: int) -> np.ndarray:
    """Sum ``weight * outer(x, x)`` within each partition, then merge the sums element-wise."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            x = as_matrix(batch["x"], size)
            sums += (x.T * batch["weight"].to_numpy()) @ x
        yield pa.record_batch({"entry": np.arange(size * size), "part": sums.ravel()})

    partial_sums_df = df.mapInArrow(compute_partial_sums, "entry LONG, part DOUBLE")
    totals = [
        total
        for _, total in sorted(partial_sums_df.groupBy("entry").sum("part").collect())
    ]
    return np.array(totals).reshape(size, size)
