"""Test the built-in forest training queries with their default settings."""

import pandas as pd
import pytest

from millwright.plans import training
from millwright.spec import DEFAULT_SPEC
from tests.compare import run_reference_sql, pairwise_auc, to_pandas

LABEL = DEFAULT_SPEC.label


def auc(predictions: pd.DataFrame) -> float:
    return pairwise_auc(predictions[LABEL], predictions.probability_failure)


def assert_scores_the_test_rows(
    predictions: pd.DataFrame, split_query: str, folder: str
) -> None:
    expected = (
        run_reference_sql(split_query, folder).to_pandas().query("split == 'test'")
    )
    assert sorted(predictions.reading_id) == sorted(expected.reading_id)
    assert predictions.probability_failure.between(0, 1).all()
    assert (predictions.prediction == (predictions.probability_failure > 0.5)).all()


def test_model_detects_failures_on_unseen_machines(spark, medium_folder):
    predictions = to_pandas(training.train_model_machine_holdout(spark, medium_folder))
    assert_scores_the_test_rows(predictions, "split_by_machine", medium_folder)
    assert auc(predictions) > 0.8


def test_walk_forward_validation_uses_four_folds(spark, awkward_folder):
    row_count = run_reference_sql("training_features", awkward_folder).num_rows
    folds = sorted(training.walk_forward_validation(spark, awkward_folder).collect())
    assert [fold[:2] for fold in folds] == [
        (k, k * row_count // 5) for k in (1, 2, 3, 4)
    ]
    assert (
        folds[-1].train_rows + folds[-1].test_rows == row_count
        and folds[-1].roc_auc > 0.75
    )


def test_tuning_evaluates_full_parameter_grid(spark, awkward_folder):
    trials = sorted(training.tune_forest(spark, awkward_folder).collect())
    assert [trial[:2] for trial in trials] == [
        (depth, leaf_size) for depth in (4, 8, 12) for leaf_size in (1, 20)
    ]
    (chosen,) = (trial for trial in trials if trial.chosen)
    assert chosen.validation_auc == max(trial.validation_auc for trial in trials)
    assert min(chosen.validation_auc, chosen.test_auc) > 0.75


def test_feature_selection_starts_from_all_features(spark, awkward_folder):
    steps = sorted(training.select_features(spark, awkward_folder).collect())
    (chosen,) = (step for step in steps if step.chosen)
    assert set(steps[0].features.split(",")) == set(DEFAULT_SPEC.features)
    assert (
        chosen.validation_auc >= steps[0].validation_auc - 0.01
        and chosen.test_auc > 0.75
    )
