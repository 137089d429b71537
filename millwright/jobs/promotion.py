"""Retrain on corrected labels and promote the new model only if it outperforms the current one."""

from operator import call

from pyspark.sql import DataFrame

from millwright.jobs.concurrency import run_concurrently
from millwright.jobs.labels import relabel
from millwright.jobs.selection import held_out_scores
from millwright.jobs.training import build_split_features
from millwright.models.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestClassifier,
    ForestSettings,
)
from millwright.models.preprocessing import require_both_classes
from millwright.models.registry import load_model, new_model_version
from millwright.operators.metrics import evaluate, overall_auc
from millwright.operators.split import split_train_test
from millwright.sources.scratch import materialize, scratch_scope
from millwright.sources.store import Store


@scratch_scope()
def retrain_and_promote(
    readings: DataFrame,
    reports: DataFrame,
    model_folder: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Store:
    """Train a candidate on technician-corrected labels and compare it with the serving model.

    Both are evaluated on the latest 20% of the readings. The candidate is always saved as a new
    version with its ``metrics`` and ``comparison``, but is promoted only if its ROC AUC is higher.
    """
    spark = readings.sparkSession
    current_model = load_model(spark, model_folder)
    spec = current_model.spec
    train, test = split_train_test(
        build_split_features(relabel(readings, reports), spec)
    )
    test_class_counts = require_both_classes(test, spec.label, "test")

    def train_and_evaluate_candidate() -> tuple[ForestClassifier, DataFrame]:
        model = ForestClassifier.fit(train, spec, settings)
        return model, materialize(evaluate(held_out_scores(model, test)))

    def evaluate_current_model() -> float:
        return overall_auc(held_out_scores(current_model, test))

    (candidate_model, metrics), current_auc = run_concurrently(
        spark, call, [train_and_evaluate_candidate, evaluate_current_model]
    )
    candidate_auc = metrics.first().roc_auc
    should_promote = candidate_auc > current_auc
    counts = train.count(), sum(test_class_counts.values()), test_class_counts[1]
    comparison = spark.createDataFrame(
        [
            ("current", *counts, current_auc, not should_promote),
            ("candidate", *counts, candidate_auc, should_promote),
        ],
        """model STRING, train_rows BIGINT, test_rows BIGINT, test_failures BIGINT,
           roc_auc DOUBLE, serving BOOLEAN""",
    )
    store = Store(spark, model_folder)
    with new_model_version(store, candidate_model, serve=should_promote) as draft:
        draft.replace("metrics", metrics)
        draft.replace("comparison", comparison)
    return store
