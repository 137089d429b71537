"""Pairwise Pearson correlations computed in a single pass over the data."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.kernels import as_matrix
from millwright.operators.impute import build_timestamped_series
from millwright.spec import FeatureSpec

_MOMENT_COLUMNS = ("mean_a", "mean_b", "aa", "bb", "ab")


def compute_correlations(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pairs`` and ``correlation`` for each pair in each set.

    Each set uses only the rows where all its columns are non-null. The correlation is null if
    either column is constant.

    Hundreds of ``corr`` aggregates would exceed Spark's codegen limits, so each task reduces its
    batches to centred co-moments with one matrix product, and Spark merges the partial results.
    """
    columns = sorted({column for column_set in column_sets for column in column_set})
    index_sets = [
        [columns.index(column) for column in column_set] for column_set in column_sets
    ]
    pairs = [pair for column_set in column_sets for pair in combinations(column_set, 2)]

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = [0] * len(index_sets)
        means = [np.zeros(len(indices)) for indices in index_sets]
        comoments = [np.zeros((len(indices), len(indices))) for indices in index_sets]
        for batch in batches:
            matrix = np.ascontiguousarray(as_matrix(batch["values"], len(columns)).T)
            for i, indices in enumerate(index_sets):
                values = matrix[indices]
                values = values.compress(~np.isnan(values).any(axis=0), axis=1)
                if not (num_rows := values.shape[1]):
                    continue
                # Shift by the first value so a constant column has exactly zero variance.
                mean = values[:, 0] + (values - values[:, :1]).mean(axis=1)
                centred = values - mean[:, None]
                delta = mean - means[i]
                weight = num_rows / (counts[i] + num_rows)
                comoments[i] += centred @ centred.T + np.outer(delta, delta) * (
                    counts[i] * weight
                )
                means[i] += delta * weight
                counts[i] += num_rows
        set_stats = []
        for count, mean, comoment in zip(counts, means, comoments):
            a, b = np.triu_indices(len(mean), 1)
            sums = (comoment[a, a], comoment[b, b], comoment[a, b])
            set_stats.append((np.full(len(a), count), mean[a], mean[b], *sums))
        stat_arrays = map(np.concatenate, zip(*set_stats))
        yield pa.record_batch(
            [np.arange(len(pairs)), *stat_arrays], ["pair", "n", *_MOMENT_COLUMNS]
        )

    schema = "pair LONG, n LONG, " + ", ".join(
        f"{name} DOUBLE" for name in _MOMENT_COLUMNS
    )
    values_df = df.selectExpr(
        f"array({', '.join(f'double({c})' for c in columns)}) AS values"
    )
    moments_df = values_df.mapInArrow(compute_partition_moments, schema).where("n > 0")

    pair_window = Window.partitionBy("pair")
    offsets = {
        s: F.col(f"mean_{s}") - F.min(f"mean_{s}").over(pair_window) for s in "ab"
    }

    def pooled_comoment_sql(x: str, y: str) -> str:
        return f"(sum({x}{y} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n))"

    denominator = (
        f"sqrt({pooled_comoment_sql('a', 'a')}) * sqrt({pooled_comoment_sql('b', 'b')})"
    )
    correlations_df = (
        moments_df.withColumns(offsets)
        .groupBy("pair")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"try_divide({pooled_comoment_sql('a', 'b')}, {denominator})").alias(
                "r"
            ),
        )
    )
    columns_a, columns_b = zip(*pairs)
    pair_names = pa.table(
        {"pair": range(len(pairs)), "column_a": columns_a, "column_b": columns_b}
    )
    return (
        df.sparkSession.createDataFrame(pair_names)
        .join(correlations_df, "pair", "left")
        .selectExpr(
            "column_a",
            "column_b",
            "coalesce(n, 0) AS pairs",
            "IF(abs(r) > 1, sign(r), r) AS correlation",
        )
    )


def compute_feature_correlations(
    features_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    columns = sorted([*spec.numeric_features, spec.label])
    return compute_correlations(features_df, [columns]).selectExpr(
        "column_a AS feature_a", "column_b AS feature_b", "correlation"
    )


def compute_autocorrelation(
    readings: DataFrame, spec: FeatureSpec, max_lag: int = 20
) -> DataFrame:
    """Compute each signal's fleet-wide autocorrelation at lags of 1 to ``max_lag`` readings."""
    lag_columns = {
        f"_{lag}_{s}": (s, lag) for s in spec.signals for lag in range(1, max_lag + 1)
    }
    series = build_timestamped_series(readings, spec).look_back(
        max_lag,
        lambda window: {
            name: F.lag(s, lag).over(window) for name, (s, lag) in lag_columns.items()
        },
    )
    pairs = [(signal, name) for name, (signal, _) in lag_columns.items()]
    return compute_correlations(series.rows, pairs).selectExpr(
        "column_a AS signal",
        "int(split_part(column_b, '_', 2)) AS lag_steps",
        "pairs",
        "correlation",
    )
