"""Signal distribution statistics, outlier detection and drift monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import is_labelled, finite_or_null_columns
from millwright.operators import scans
from millwright.operators.quantiles import value_at_rank, quantile, rank_values
from millwright.operators.skew import join_lookup
from millwright.sources.scratch import materialize
from millwright.spec import ARRIVAL_COLUMN, FeatureSpec

_BAND_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
_FENCE_TOLERANCE = 1e-9


def unpivot_signals(
    readings: DataFrame, spec: FeatureSpec, *id_columns: str
) -> DataFrame:
    """Unpivot to one row per reading and ``signal``, with a null ``value`` where missing."""
    cleaned_df = readings.withColumns(finite_or_null_columns(spec.signals))
    return cleaned_df.unpivot(list(id_columns), list(spec.signals), "signal", "value")


def unpivot_non_null_signals(
    readings: DataFrame, spec: FeatureSpec, *id_columns: str
) -> DataFrame:
    """Apply ``unpivot_signals`` and drop rows with a null value."""
    return unpivot_signals(readings, spec, *id_columns).where("value IS NOT NULL")


def summarize_signals(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute counts, mean, stddev, range and exact quartiles per signal and label class."""
    label = F.col(spec.label)
    label_class = (
        F.when(label == 1, "failing").when(label == 0, "sound").otherwise("unlabelled")
    )
    values_df = unpivot_signals(
        readings.withColumn("label_class", label_class), spec, "label_class"
    )
    keys = ["signal", "label_class"]
    ranked_df = rank_values(
        values_df,
        keys,
        {"total": scans.group_aggregate(F.sum, F.expr("value * count"))},
    )
    variance = "try_divide(sum(count * pow(value - centre, 2)), max(known) - 1)"
    return (
        ranked_df.withColumn(
            "centre", F.expr("IF(count = known, value, try_divide(total, known))")
        )
        .groupBy(keys)
        .agg(
            F.max("known").alias("known_values"),
            F.expr("sum(count) - max(known)").alias("missing_values"),
            F.expr("max(IF(value IS NULL, NULL, centre))").alias("mean"),
            F.expr(f"sqrt({variance})").alias("std"),
            F.min("value").alias("min_value"),
            *(quantile(percent / 100).alias(f"p{percent}") for percent in (25, 50, 75)),
            F.max("value").alias("max_value"),
        )
    )


def compute_signal_histograms(
    readings: DataFrame, spec: FeatureSpec, num_bins: int = 50
) -> DataFrame:
    """Compute reading counts and failure rates in equal-width bins over each signal's range."""
    values_df = unpivot_non_null_signals(readings, spec, spec.label)
    # Small enough to broadcast: one row per configured signal.
    ranges_df = values_df.groupBy("signal").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    scaled_value = "IF(high = low, 0, (value - low) / (high - low))"
    return (
        values_df.join(F.broadcast(ranges_df), "signal")
        .groupBy(
            "signal",
            F.expr(
                f"int(least(floor({scaled_value} * {num_bins}), {num_bins - 1}))"
            ).alias("bin"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count_if(is_labelled(spec.label)).alias("labelled"),
            F.count_if(F.col(spec.label) == 1).alias("failures"),
        )
        .withColumn("failure_rate", F.try_divide("failures", "labelled"))
    )


def signal_outliers(
    readings: DataFrame, spec: FeatureSpec, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return values more than ``iqr_multiplier`` IQRs outside their machine's signal quartiles."""
    keys = [spec.key, "signal"]
    values_df = unpivot_non_null_signals(
        readings.where(F.isnotnull(spec.key)), spec, *spec.ids, spec.key
    )
    quartiles_df = materialize(
        rank_values(values_df, keys)
        .groupBy(keys)
        .agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when((q1 - margin) - value > _FENCE_TOLERANCE, "low").when(
        value - (q3 + margin) > _FENCE_TOLERANCE, "high"
    )
    return (
        join_lookup(values_df, quartiles_df, keys, "inner")
        .select(*spec.ids, "signal", spec.key, "value", "q1", "q3", side.alias("side"))
        .where("side IS NOT NULL")
    )


def compute_percentile_bands(
    readings: DataFrame, spec: FeatureSpec, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles per machine and signal, within ``1 / accuracy`` relative rank error."""
    values_df = unpivot_non_null_signals(
        readings.where(F.isnotnull(spec.key)), spec, spec.key
    )
    bands_df = values_df.groupBy(spec.key, "signal").agg(
        F.count("*").alias("known_values"),
        F.percentile_approx("value", list(_BAND_PERCENTILES.values()), accuracy).alias(
            "band"
        ),
    )
    percentiles = {name: F.col("band")[i] for i, name in enumerate(_BAND_PERCENTILES)}
    return bands_df.withColumns(percentiles).drop("band")


def compute_daily_drift(
    baseline: DataFrame, requests: DataFrame, spec: FeatureSpec, num_bins: int = 10
) -> DataFrame:
    """Compute the daily population stability index (PSI) of requests against the baseline.

    Bin edges are exact baseline quantiles. Additive smoothing of 0.5 per bin avoids zero counts.
    """
    ranks = [
        F.expr(f"({i} * known + {num_bins - 1}) DIV {num_bins}")
        for i in range(1, num_bins)
    ]
    # Small enough to broadcast: one row per configured signal.
    baseline_stats_df = materialize(
        rank_values(unpivot_non_null_signals(baseline, spec), ["signal"])
        .groupBy("signal")
        .agg(
            F.array(*(value_at_rank(rank) for rank in ranks)).alias("cuts"),
            F.array(
                *(value_at_rank(rank, "rank") for rank in ranks), F.max("known")
            ).alias("usual"),
            F.expr("sum(value * count) / sum(count)").alias("baseline_mean"),
        )
    )
    dated_df = requests.withColumn("request_date", F.to_date(ARRIVAL_COLUMN))
    cumulative_counts = (
        F.expr(f"count_if(value <= cuts[{i}])") for i in range(num_bins - 1)
    )
    daily_stats_df = (
        unpivot_non_null_signals(dated_df, spec, "request_date")
        .join(F.broadcast(baseline_stats_df.select("signal", "cuts")), "signal")
        .groupBy("request_date", "signal")
        .agg(
            F.count("*").alias("requests"),
            F.avg("value").alias("request_mean"),
            F.array(*cumulative_counts, F.count("*")).alias("seen"),
        )
    )

    def bin_proportions(cumulative_column: str) -> Column:
        bin_count = f"upto - coalesce(get({cumulative_column}, i - 1), 0)"
        total = f"{cumulative_column}[{num_bins - 1}] + {num_bins / 2}D"
        return F.expr(
            f"transform({cumulative_column}, (upto, i) -> ({bin_count} + 0.5D) / ({total}))"
        )

    psi_terms = F.zip_with(
        bin_proportions("seen"),
        bin_proportions("usual"),
        lambda q, p: (q - p) * F.ln(q / p),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x)
    return daily_stats_df.join(F.broadcast(baseline_stats_df), "signal").select(
        "request_date",
        "signal",
        "requests",
        "request_mean",
        "baseline_mean",
        psi.alias("psi"),
    )
