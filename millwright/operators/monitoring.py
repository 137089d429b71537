"""Performance monitoring for deployed models, based on logged scores and observed outcomes."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import HOUR, SECOND, epoch_micros
from millwright.functions.values import all_finite, is_alert, is_labelled
from millwright.operators import scans
from millwright.operators.metrics import evaluate
from millwright.operators.series import Series
from millwright.sources.scratch import materialize
from millwright.spec import DEFAULT_SPEC

VERSION_COLUMN = "model_version"

# With this many quantiles per day and class, the error in each CDF is at most 1 / (2 * 500) plus
# the sketch's own 1 / 10,000. The AUC error is at most twice that: 0.0022.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 10_000


def _filter_labelled_scores(score_log_df: DataFrame) -> DataFrame:
    valid_df = score_log_df.where(
        all_finite(["score"]) & is_labelled(DEFAULT_SPEC.label)
    )
    return valid_df.withColumnRenamed(DEFAULT_SPEC.label, "label")


def judged_scores(score_log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return log entries with a valid ``score`` and ``label``, dropping duplicate deliveries."""
    entries_df = _filter_labelled_scores(score_log_df).select(
        "score_id", VERSION_COLUMN, "score", "label", *extra_cols
    )
    return entries_df.distinct()


def compare_versions(score_log_df: DataFrame) -> DataFrame:
    """Compare each pair of model versions by correctness and ROC AUC on the cases both scored.

    Only the latest score per case and version is used, so a rescored case still has one entry per
    version. Cases are first counted by their combination of correct and incorrect versions, and
    only those few combinations are exploded into version pairs.
    """
    entry = F.struct(VERSION_COLUMN, "score", "label", "is_right")
    cases_df = materialize(
        _filter_labelled_scores(score_log_df)
        .groupBy("case_id", VERSION_COLUMN)
        .agg(
            *(
                F.max_by(column, "score_id").alias(column)
                for column in ("score", "label")
            )
        )
        .withColumn("is_right", is_alert("score") == (F.col("label") == 1))
        .groupBy("case_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .where("size(entries) > 1")
        .withColumn("versions", F.col(f"entries.{VERSION_COLUMN}"))
    )
    pair_keys = ["version_a", "version_b"]
    version_results = F.inline(F.arrays_zip("versions", "is_right"))
    agreement_df = (
        cases_df.groupBy("versions", "entries.is_right")
        .count()
        .select("*", version_results.alias("version_a", "a"))
        .select("*", version_results.alias("version_b", "b"))
        .where("version_a < version_b")
        .groupBy(pair_keys)
        .agg(
            F.sum("count").alias("cases"),
            F.expr("sum(IF(a AND b, count, 0))").alias("both_right"),
            F.expr("sum(IF(a AND NOT b, count, 0))").alias("only_a_right"),
            F.expr("sum(IF(b AND NOT a, count, 0))").alias("only_b_right"),
            F.expr("sum(IF(a OR b, 0, count))").alias("both_wrong"),
        )
    )
    paired_scores_df = cases_df.select("versions", F.inline("entries")).withColumn(
        "rival", F.explode(F.array_remove("versions", F.col(VERSION_COLUMN)))
    )
    auc_df = (
        evaluate(paired_scores_df, [VERSION_COLUMN, "rival"])
        .withColumns(
            dict(
                zip(
                    pair_keys,
                    (
                        F.least(VERSION_COLUMN, "rival"),
                        F.greatest(VERSION_COLUMN, "rival"),
                    ),
                )
            )
        )
        .groupBy(pair_keys)
        .agg(
            *(
                F.expr(
                    f"max(IF({VERSION_COLUMN} = version_{s}, roc_auc, NULL)) AS auc_{s}"
                )
                for s in "ab"
            )
        )
    )
    return agreement_df.join(auc_df, pair_keys)


def compute_trailing_auc(
    scored_df: DataFrame, keys: Sequence[str], window_days: int = 28
) -> DataFrame:
    """Approximate ROC AUC to within 0.0025 over the trailing ``window_days`` for each ``ts`` date.

    Each day is pre-aggregated into a fixed-size quantile sketch per class, so a row is read once
    rather than once per window, and window size does not grow with the data volume.
    """
    percentiles_sql = ", ".join(
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )

    def build_sketch(label: int) -> Column:
        score_sql = f"IF(label = {label}, score, NULL)"
        points_sql = f"percentile_approx({score_sql}, array({percentiles_sql}), {_SKETCH_ACCURACY})"
        return F.expr(
            f"named_struct('rows', count({score_sql}), 'points', {points_sql})"
        )

    def merge_sketches(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.concatenate([sketch["points"] for sketch in sketches])
        weights = np.repeat(
            [float(sketch["rows"]) for sketch in sketches], len(sketches[0]["points"])
        )
        order = np.argsort(points)
        return points[order], weights[order] / weights.sum()

    def estimate_auc(
        pos_sketches: np.ndarray, neg_sketches: np.ndarray
    ) -> float | None:
        if len(pos_sketches) == 0 or len(neg_sketches) == 0:
            return None
        (pos_scores, pos_weights), (neg_scores, neg_weights) = merge_sketches(
            pos_sketches
        ), merge_sketches(neg_sketches)
        neg_cdf = np.concatenate([[0.0], np.cumsum(neg_weights)])
        cdf_sums = (
            neg_cdf[np.searchsorted(neg_scores, pos_scores)]
            + neg_cdf[np.searchsorted(neg_scores, pos_scores, "right")]
        )
        return min(1.0, pos_weights @ cdf_sums / 2)

    @F.pandas_udf("double")
    def estimate_auc_udf(pos_sketches: pd.Series, neg_sketches: pd.Series) -> pd.Series:
        return pd.Series(map(estimate_auc, pos_sketches, neg_sketches), dtype="float64")

    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("end_date"))
        .rangeBetween(1 - window_days, 0)
    )

    def collect_sketches(sketch_col: str) -> Column:
        return F.collect_list(
            F.expr(f"IF({sketch_col}.rows > 0, {sketch_col}, NULL)")
        ).over(window)

    daily_df = scored_df.groupBy(*keys, F.to_date("ts").alias("end_date")).agg(
        build_sketch(1).alias("failing"), build_sketch(0).alias("sound")
    )
    return daily_df.select(
        *keys,
        "end_date",
        F.sum("failing.rows").over(window).alias("positives"),
        F.sum("sound.rows").over(window).alias("negatives"),
        estimate_auc_udf(collect_sketches("failing"), collect_sketches("sound")).alias(
            "roc_auc"
        ),
    )


def compute_warning_lead_times(
    score_log_df: DataFrame, max_lead_micros: int = HOUR
) -> DataFrame:
    """Compute detection status and warning lead time for each failure episode a version scored.

    A warning is an alert on one of the healthy readings leading up to the episode, at most
    ``max_lead_micros`` microseconds before it starts.
    """
    keys = [VERSION_COLUMN, "machine_id"]
    entries_df = materialize(judged_scores(score_log_df, "machine_id", "ts"))
    is_failing = F.col("label") == 1
    entry_key = F.struct("score_id", "ts")
    series = (
        Series.of(entries_df, keys, ["ts", "score_id"])
        .with_columns({"failure": F.when(is_failing, entry_key)})
        .scan(
            {
                "label_before": scans.previous_non_null("label"),
                "upcoming": scans.next_non_null("failure"),
            }
        )
        .where(is_failing | is_alert("score"))
        .with_columns(
            {
                "start": F.when(
                    is_failing & ~F.col("label_before").eqNullSafe(1), entry_key
                )
            }
        )
        .scan({"start": scans.last_non_null("start")})
    )
    lead_micros = epoch_micros("upcoming.ts") - epoch_micros("ts")
    episode_start = F.when(is_failing, F.col("start")).otherwise(F.col("upcoming"))
    return (
        series.rows.where(is_failing | (lead_micros <= max_lead_micros))
        .withColumns(
            {
                "first_score_id": episode_start["score_id"],
                "start_ts": episode_start["ts"],
            }
        )
        .groupBy("first_score_id", *keys, "start_ts")
        .agg(
            F.bool_or(is_failing & is_alert("score")).alias("detected"),
            F.count_if(~is_failing).alias("warnings"),
            (F.max(F.when(~is_failing, lead_micros)) / SECOND).alias("lead_seconds"),
        )
    )
