"""Evaluation metrics for binary classifiers.

The metrics take a DataFrame with a ``score`` in [0, 1] and a ``label`` of 0 or 1, and are computed
per group of ``keys``. With no keys, they are computed over all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.values import is_alert, ratio
from millwright.operators import scans
from millwright.operators.series import BLOCK_COLUMN, Series
from millwright.sources.scratch import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def as_scored(
    df: DataFrame, label_col: str, score_col: str = "probability_failure"
) -> DataFrame:
    """Rename the given columns to ``label`` and ``score``, as the metric functions expect."""
    return df.withColumnsRenamed({label_col: "label", score_col: "score"})


def count_labels_by_score(scored_df: DataFrame, keys: Sequence[str]) -> Series:
    """Count ``positives`` and ``negatives`` per group and distinct score, in ascending score order."""
    counts_df = scored_df.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return Series.of(materialize(counts_df), keys, ["score"])


def _confusion_counts(positives: Column, negatives: Column) -> list[Column]:
    """Build the four confusion matrix aggregates from per-row positive and negative counts."""
    alert = is_alert("score")
    cells = [
        (alert, positives),
        (alert, negatives),
        (~alert, positives),
        (~alert, negatives),
    ]
    sums = (
        F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))
        for condition, weight in cells
    )
    return [total.alias(name) for name, total in zip(CONFUSION_COLUMNS, sums)]


def _sum_or_zero(count: str) -> Column:
    return F.expr(f"coalesce(sum({count}), 0)").alias(count)


def _metric_exprs() -> dict[str, Column]:
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    return {
        "accuracy": ratio(tp + tn, total),
        **_class_metric_exprs(tp, fp, fn),
        "prevalence": ratio(tp + fn, total),
    }


def _class_metric_exprs(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }


def compute_binary_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and prevalence (0 if undefined)."""
    label = F.col("label")
    return (
        scored_df.groupBy(*keys)
        .agg(*_confusion_counts(label, 1 - label))
        .withColumns(_metric_exprs())
    )


def evaluate(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``compute_binary_metrics`` plus the exact ``roc_auc`` (null if a class is absent).

    AUC is the fraction of (positive, negative) pairs that the score ranks correctly, with ties
    counted as half. A running sum counts the pairs within each block of distinct scores.
    Cross-block pairs are derived from the block totals, so one pass over the scores is enough.
    """
    series = count_labels_by_score(scored_df, keys)
    positives = F.col("positives")
    negatives = F.col("negatives")
    cumulative_negatives = F.sum(negatives).over(
        scans.frame_through_current_row(series.block_window)
    )
    blocks_df = (
        series.rows.withColumn(
            "pairs", positives * (cumulative_negatives - negatives / 2)
        )
        .groupBy(series.block_keys)
        .agg(*_confusion_counts(positives, negatives), F.sum("pairs").alias("pairs"))
    )
    preceding_blocks = scans.frame_before_current_row(
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    )
    auc_sql = """try_divide(sum(pairs + double(tp + fn) * coalesce(below, 0)),
                         double(sum(tp + fn)) * sum(fp + tn))"""
    totals_df = (
        blocks_df.withColumn("below", F.expr("sum(fp + tn)").over(preceding_blocks))
        .groupBy(*keys)
        .agg(*map(_sum_or_zero, CONFUSION_COLUMNS), F.expr(auc_sql).alias("area"))
    )
    return totals_df.withColumns({**_metric_exprs(), "roc_auc": F.col("area")}).drop(
        "area"
    )


def overall_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC over all rows as a scalar."""
    return evaluate(scored_df).select("roc_auc").first()[0]


def classification_report(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro and weighted averages, and accuracy.

    A class is reported if it occurs among the labels or the predictions.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    neg_metrics = _class_metric_exprs(tn, fn, fp)
    pos_metrics = _class_metric_exprs(tp, fp, fn)
    has_negative = total > tp
    has_positive = total > tn
    num_classes = has_negative.cast("int") + has_positive.cast("int")
    # The metrics of an absent class are 0, so they contribute nothing to either sum.
    macro_avg = {
        name: ratio(neg_metrics[name] + pos_metrics[name], num_classes)
        for name in neg_metrics
    }
    weighted_avg = {
        n: ratio(neg_metrics[n] * (tn + fp) + pos_metrics[n] * (tp + fn), total)
        for n in neg_metrics
    }
    null_metric = F.lit(None).cast("double")
    accuracy = {
        "precision": null_metric,
        "recall": null_metric,
        "f1": F.col("accuracy"),
    }

    def build_report_row(
        name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        values = (value.alias(metric_name) for metric_name, value in metrics.items())
        return F.struct(
            F.lit(name).alias("report_row"), *values, support.alias("support")
        )

    report_rows = F.array(
        F.when(has_negative, build_report_row("0", neg_metrics, tn + fp)),
        F.when(has_positive, build_report_row("1", pos_metrics, tp + fn)),
        build_report_row("accuracy", accuracy, total),
        build_report_row("macro avg", macro_avg, total),
        build_report_row("weighted avg", weighted_avg, total),
    )
    return compute_binary_metrics(scored_df, keys).select(
        *keys, F.inline(F.array_compact(report_rows))
    )


def compute_threshold_curve(
    scored_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics using each distinct score as an inclusive alert threshold.

    ``is_best`` flags the row with the highest F1 in each group. Ties go to the highest threshold.
    """
    tp = F.col("tp")
    fp = F.col("fp")
    positives = F.col("all_positives")
    descending_scores = count_labels_by_score(scored_df, keys).reversed()
    curve = (
        descending_scores.scan(
            {
                "tp": scans.running_sum("positives"),
                "fp": scans.running_sum("negatives"),
                "all_positives": scans.group_aggregate(F.sum, "positives"),
                "all_negatives": scans.group_aggregate(F.sum, "negatives"),
            }
        )
        .with_columns(_class_metric_exprs(tp, fp, positives - tp))
        .with_columns({"merit": F.struct("f1", "score")})
        .scan({"best": scans.group_aggregate(F.max, "merit")})
    )
    return curve.rows.select(
        *keys,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        "precision",
        "recall",
        ratio(fp, F.col("all_negatives")).alias("false_positive_rate"),
        "f1",
        (F.col("score") == F.col("best.score")).alias("is_best"),
    )


def compute_calibration_bins(
    scored_df: DataFrame, keys: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed failure rate and Brier score per equal-width score bin."""
    score, label = F.col("score"), F.col("label")
    bin_index = F.least(F.floor(score * num_bins), F.lit(num_bins - 1)).cast("int")
    return scored_df.groupBy(*keys, bin_index.alias("bin")).agg(
        F.count("*").alias("row_count"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("failure_rate"),
        F.avg((score - label) * (score - label)).alias("brier"),
    )
