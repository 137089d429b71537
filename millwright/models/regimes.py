"""Operating regimes: k-means clusters of machine settings.

A single k-means run can converge to a poor local optimum, and each restart would scan the full
dataset many times. Restarts therefore run on a bounded, weighted grid that Spark aggregates from
all rows. The best result is then refined on the full dataset, which takes very few passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import all_finite
from millwright.sources.scratch import cached

_GRID_CELLS = 16_384
_NUM_RESTARTS = 32
_MAX_ITERATIONS = 200
_TOLERANCE = 0.002


@dataclass(frozen=True)
class RegimeModel:
    """Sorted centroids in original units; distances are computed on scaled settings."""

    settings: tuple[str, ...]
    scales: list[float]
    centres: list[list[float]]

    def nearest(self) -> Column:
        """Return the nearest ``regime`` and its squared ``distance``; ties use the lowest index."""
        candidates = []
        for regime, centroid in enumerate(self.centres):
            dimensions = zip(self.settings, centroid, self.scales)
            distance = " + ".join(
                f"pow(({c} - {coord!r}D) / {scale!r}D, 2)"
                for c, coord, scale in dimensions
            )
            candidates.append(
                f"named_struct('distance', {distance}, 'regime', {regime})"
            )
        candidate_array = F.expr(f"array({', '.join(candidates)})")
        return F.array_min(
            candidate_array.cast("array<struct<distance: double, regime: int>>")
        )

    def assign(self, readings: DataFrame) -> DataFrame:
        """Filter to readings whose settings are all finite and add ``regime`` and ``centre``."""
        valid_df = readings.where(all_finite(self.settings))
        centroid = F.get(F.lit(self.centres).cast("array<array<double>>"), "regime")
        return valid_df.withColumn("regime", self.nearest()["regime"]).withColumn(
            "centre", centroid
        )


def fit_regimes(
    readings: DataFrame, settings: Sequence[str], num_clusters: int = 4, seed: int = 42
) -> RegimeModel:
    """Cluster readings by their settings. With too few distinct points, each is a centroid."""
    with cached(readings.where(all_finite(settings)).select(*settings)) as points:
        return _fit_kmeans(points, num_clusters, seed)


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> RegimeModel:
    settings = tuple(points.columns)
    num_bins = max(2, int(_GRID_CELLS ** (1 / len(settings))) // 2)
    probabilities = ", ".join(f"{i / num_bins}D" for i in range(num_bins + 1))
    profiles = points.agg(
        *(
            F.expr(
                f"""struct(IF(min({c}) < max({c}), stddev_pop({c}), 1) AS scale,
                              percentile_approx({c}, array({probabilities}), 1000) AS quantiles)"""
            )
            for c in settings
        )
    ).first()
    scales = [profile.scale for profile in profiles]
    if profiles[0].quantiles is None:
        return RegimeModel(settings, scales, [])

    cells, weights = _aggregate_to_grid(
        points, [profile.quantiles for profile in profiles]
    )
    if len(cells) < num_clusters:
        centroids = np.array(
            points.distinct().orderBy(*settings).take(num_clusters), float
        )
    else:
        centroids = (
            _run_kmeans_restarts(cells / scales, weights, num_clusters, seed) * scales
        )
    return _refine_centroids(
        points, RegimeModel(settings, scales, sorted(centroids.tolist()))
    )


def _aggregate_to_grid(
    points: DataFrame, quantiles: list[list[float]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return cell means and counts, using quantile bins for dense data and uniform for outliers."""
    inner_edges = [
        np.union1d(q, np.linspace(q[0], q[-1], len(q)))[1:].tolist() for q in quantiles
    ]
    bucket_columns = [f"_cell_{column}" for column in points.columns]
    bucketizer = Bucketizer(
        splitsArray=[[-np.inf, *(edges or [0.0]), np.inf] for edges in inner_edges],
        inputCols=points.columns,
        outputCols=bucket_columns,
    )
    grouped = bucketizer.transform(points).groupBy(bucket_columns)
    stats_df = grouped.agg(F.count("*"), *map(F.avg, points.columns))
    cell_stats = np.array(sorted(stats_df.collect()))[:, len(bucket_columns) :]
    return cell_stats[:, 1:], cell_stats[:, 0]


def _run_kmeans_restarts(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Run weighted k-means with several k-means++ restarts and return the lowest-cost centroids."""
    rng, results = np.random.default_rng(seed), []

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (values - coords[:, None]) ** 2
            for values, coords in zip(cells.T, centroids.T)
        )

    for _ in range(_NUM_RESTARTS):
        centroids, sampling_weights = cells[:0], weights
        for _ in range(num_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        for _ in range(_MAX_ITERATIONS):
            membership = (
                squared_distances(centroids).argmin(axis=0)
                == np.arange(num_clusters)[:, None]
            ) * weights
            sizes = membership.sum(axis=1, keepdims=True)
            prev_centroids = centroids
            centroids = np.where(
                sizes > 0, membership @ cells / np.maximum(sizes, 1), prev_centroids
            )
            if np.abs(centroids - prev_centroids).max() < _TOLERANCE / 10:
                break
        results.append((weights @ squared_distances(centroids).min(axis=0), centroids))
    return min(results, key=lambda result: result[0])[1]


def _refine_centroids(points: DataFrame, model: RegimeModel) -> RegimeModel:
    """Run Lloyd's algorithm on all points until the centroids converge."""
    settings, scales = model.settings, model.scales
    for _ in range(_MAX_ITERATIONS):
        assigned_df = points.withColumn("_nearest", model.nearest())
        cluster_stats = (
            assigned_df.groupBy("_nearest.regime").agg(*map(F.avg, settings)).collect()
        )
        means = [list(row[1:]) for row in sorted(cluster_stats)]
        if len(means) < len(model.centres):
            farthest_point = (
                assigned_df.orderBy(F.desc("_nearest.distance"))
                .select(*settings)
                .first()
            )
            means += [list(farthest_point)] * (len(model.centres) - len(means))
        elif np.abs((np.array(means) - model.centres) / scales).max() <= _TOLERANCE:
            return model
        model = RegimeModel(settings, scales, sorted(means))
    raise RuntimeError(f"the regimes did not settle in {_MAX_ITERATIONS} passes")
