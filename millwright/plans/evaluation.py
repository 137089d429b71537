"""Queries that evaluate deployed model versions from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models.calibration import calibrate, fit_calibration
from millwright.operators import metrics, monitoring
from millwright.operators.monitoring import VERSION_COLUMN
from millwright.sources.scratch import create_scratch_folder
from millwright.sources.store import save_table
from millwright.sources.tables import read_table


def _read_labelled_scores(
    spark: SparkSession, data_folder: str, *columns: str
) -> DataFrame:
    return monitoring.judged_scores(
        read_table(spark, data_folder, "score_log"), *columns
    )


def binary_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each version's confusion matrix, accuracy, precision, recall, F1 and prevalence."""
    return metrics.compute_binary_metrics(
        _read_labelled_scores(spark, data_folder), [VERSION_COLUMN]
    )


def roc_auc(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each version's exact area under the ROC curve."""
    return metrics.evaluate(
        _read_labelled_scores(spark, data_folder), [VERSION_COLUMN]
    ).selectExpr(
        VERSION_COLUMN, "tp + fn AS positives", "fp + tn AS negatives", "roc_auc"
    )


def classification_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report each version's precision, recall, F1 and support per class, with their averages."""
    return metrics.classification_report(
        _read_labelled_scores(spark, data_folder), [VERSION_COLUMN]
    )


def threshold_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each version's full ROC and precision-recall curves, flagging the best threshold."""
    return metrics.compute_threshold_curve(
        _read_labelled_scores(spark, data_folder), [VERSION_COLUMN]
    )


def calibration_bins(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each version's predicted probabilities with observed failure rates in ten bins."""
    return metrics.compute_calibration_bins(
        _read_labelled_scores(spark, data_folder), [VERSION_COLUMN]
    )


def calibrate_probabilities(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit and save an isotonic regression per version, then map its scores to failure rates."""
    counts = metrics.count_labels_by_score(
        _read_labelled_scores(spark, data_folder), [VERSION_COLUMN]
    )
    steps = save_table(
        fit_calibration(counts), create_scratch_folder(spark, "calibration"), "steps"
    )
    scores_df = counts.rows.selectExpr(
        VERSION_COLUMN,
        "score",
        "positives + negatives AS row_count",
        "positives AS failures",
    )
    return calibrate(scores_df, steps, [VERSION_COLUMN])


def machine_model_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate each version per machine and month, to find where and when it underperforms."""
    labelled_df = _read_labelled_scores(spark, data_folder, "machine_id", "ts")
    monthly_df = labelled_df.withColumn(
        "month_start", F.trunc(F.to_date("ts"), "month")
    )
    keys = [VERSION_COLUMN, "machine_id", "month_start"]
    return metrics.evaluate(monthly_df, keys).selectExpr(
        *keys,
        "tp + fp + fn + tn AS row_count",
        "tp + fn AS failures",
        "tp + fp AS alerts",
        "precision",
        "recall",
        "roc_auc",
    )


def model_version_comparison(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare model versions pairwise on the cases that both scored."""
    return monitoring.compare_versions(read_table(spark, data_folder, "score_log"))


def approx_roc_auc(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each version's trailing 28-day ROC AUC for every day, to within 0.0025."""
    return monitoring.compute_trailing_auc(
        _read_labelled_scores(spark, data_folder, "ts"), [VERSION_COLUMN]
    )


def warning_lead_times(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report whether each version detected each failure episode, and its warning lead time."""
    return monitoring.compute_warning_lead_times(
        read_table(spark, data_folder, "score_log")
    )
