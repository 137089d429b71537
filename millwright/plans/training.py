"""Query plans for model training, validation and selection."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millwright.jobs import forecasting, promotion, selection
from millwright.jobs.export import export_forest
from millwright.jobs.training import (
    build_split_features,
    train_from_csv_lines,
    train_model,
)
from millwright.models import anomaly
from millwright.models.forest import ForestClassifier
from millwright.models.logistic import fit_logistic
from millwright.models.regimes import fit_regimes
from millwright.operators.metrics import CONFUSION_COLUMNS
from millwright.operators.split import split_train_test
from millwright.plans import inputs
from millwright.sources.scratch import create_scratch_folder, scratch_scope
from millwright.sources.store import save_table
from millwright.sources.tables import read_table
from millwright.spec import SETTING_COLUMNS, DEFAULT_SPEC


def _load_train_split(spark: SparkSession, data_folder: str) -> DataFrame:
    return split_train_test(
        build_split_features(inputs.readings(spark, data_folder), DEFAULT_SPEC)
    )[0]


def train_model_from_csv(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train end to end on the CSV exports and return one row of counts and test metrics."""
    lines_df = inputs.load_csv_lines(spark, data_folder)
    metrics_df = train_from_csv_lines(
        lines_df, create_scratch_folder(spark, "model")
    ).read("metrics")
    count_columns = ("rows_read", "rows_dropped", "train_rows", "test_rows")
    metric_columns = ("accuracy", "precision", "recall", "f1", "roc_auc")
    return metrics_df.select(
        *count_columns, "prevalence", *CONFUSION_COLUMNS, *metric_columns
    )


def train_model_time_holdout(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save the classifier, and return predictions for the latest 20% of readings."""
    store = train_model(
        inputs.readings(spark, data_folder), create_scratch_folder(spark, "model")
    )
    return store.read("predictions")


def train_model_machine_holdout(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save the classifier, and return predictions for the held-out machines."""
    model_folder = create_scratch_folder(spark, "model")
    store = train_model(
        inputs.readings(spark, data_folder), model_folder, split_by="machine"
    )
    return store.read("predictions")


def train_model_open_schema(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train with extra numeric, string and boolean columns, and return the test predictions."""
    readings_df, spec = inputs.extended_readings(spark, data_folder)
    return train_model(readings_df, create_scratch_folder(spark, "model"), spec).read(
        "predictions"
    )


def export_trained_forest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train as in ``train_model_time_holdout`` and export the model as a ``forest_nodes`` table."""
    model_store = train_model(
        inputs.readings(spark, data_folder), create_scratch_folder(spark, "model")
    )
    return export_forest(
        spark, model_store.folder, create_scratch_folder(spark, "nodes")
    ).read("forest_nodes")


@scratch_scope()
def feature_importance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train a forest and rank its features by importance."""
    ranked_features = ForestClassifier.fit(
        _load_train_split(spark, data_folder), DEFAULT_SPEC
    ).ranked_features()
    features, importances = zip(*ranked_features)
    ranks = range(1, len(ranked_features) + 1)
    # Unlike a list of rows, an Arrow table is read without starting Python workers.
    arrow_table = pa.table(
        {"feature": features, "importance": importances, "importance_rank": ranks}
    )
    return spark.createDataFrame(
        arrow_table, "feature STRING, importance DOUBLE, importance_rank INT"
    )


@scratch_scope()
def logistic_baseline(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each numeric feature's logistic regression odds ratio per standard deviation."""
    coefficients = fit_logistic(_load_train_split(spark, data_folder), DEFAULT_SPEC)
    rows = [(term, math.exp(coefficient)) for term, coefficient in coefficients.items()]
    return spark.createDataFrame(rows, "term STRING, odds_ratio DOUBLE")


def walk_forward_validation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate the classifier on four consecutive time folds, training each on earlier data."""
    return selection.walk_forward(inputs.readings(spark, data_folder))


def tune_forest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate six depth and leaf size combinations on a validation period.

    The best model is saved, and its test AUC is included in the result.
    """
    readings_df = inputs.readings(spark, data_folder)
    model_folder = create_scratch_folder(spark, "model")
    return selection.tune_forest(readings_df, model_folder).read("candidates")


def select_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run backward feature elimination and return the validation AUC of each subset.

    The smallest subset with an acceptable AUC is saved.
    """
    readings_df = inputs.readings(spark, data_folder)
    model_folder = create_scratch_folder(spark, "model")
    return selection.select_features(readings_df, model_folder).read("candidates")


def forecast_failures(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict the probability of failure within six readings of each non-failure test reading."""
    readings_df = inputs.readings(spark, data_folder)
    model_folder = create_scratch_folder(spark, "model")
    return forecasting.train_forecaster(readings_df, model_folder).read("predictions")


def remaining_life_regression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict remaining useful life, measured in readings, for each non-failure test reading."""
    model_folder = create_scratch_folder(spark, "model")
    store = forecasting.train_life_estimator(
        inputs.readings(spark, data_folder), model_folder
    )
    return store.read("predictions")


def retrain_and_promote(spark: SparkSession, data_folder: str) -> DataFrame:
    """Retrain on corrected labels, compare with the saved forest and report the serving model."""
    label_reports_df = read_table(spark, data_folder, "label_reports")
    model_folder = inputs.create_saved_forest_folder(spark, data_folder)
    store = promotion.retrain_and_promote(
        inputs.readings(spark, data_folder), label_reports_df, model_folder
    )
    return store.read("comparison")


def operating_regimes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster readings into four operating regimes by their pressure and temperature settings."""
    readings_df = inputs.readings(spark, data_folder)
    clustered_df = fit_regimes(readings_df, SETTING_COLUMNS).assign(readings_df)
    return clustered_df.selectExpr(
        *DEFAULT_SPEC.ids,
        "regime",
        "centre[0] AS centre_pressure",
        "centre[1] AS centre_temperature"
    )


def anomaly_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each complete reading by its distance from its machine's saved baseline profile."""
    readings_df = inputs.readings(spark, data_folder)
    profiles_folder = create_scratch_folder(spark, "profiles")
    profiles_df = save_table(
        anomaly.fit_profiles(readings_df, DEFAULT_SPEC), profiles_folder, "profiles"
    )
    return anomaly.compute_anomaly_scores(readings_df, profiles_df, DEFAULT_SPEC)
