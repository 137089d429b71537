"""Tests that independent steps of a training job run concurrently."""

from threading import Event

from millwright.jobs import promotion
from millwright.jobs.training import train_model
from millwright.models.forest import ForestClassifier, ForestSettings
from millwright.plans import inputs
from millwright.sources.store import Draft
from millwright.sources.tables import read_table

SMALL_FOREST = ForestSettings(trees=2, max_depth=2)


def test_data_reports_are_not_blocked_by_predictions(
    spark, awkward_folder, tmp_path, monkeypatch
):
    report_started = Event()
    original_replace = Draft.replace

    def replace_with_delayed_predictions(draft, table, rows):
        assert table != "predictions" or report_started.wait(120)
        if table == "splits":
            report_started.set()
        original_replace(draft, table, rows)

    monkeypatch.setattr(Draft, "replace", replace_with_delayed_predictions)
    readings = inputs.readings(spark, awkward_folder)
    store = train_model(readings, str(tmp_path), settings=SMALL_FOREST)
    assert {"metrics", "classification_report", "splits", "missing_values"} <= set(
        store.tables
    )


def test_serving_model_is_evaluated_concurrently_with_fit(
    spark, awkward_folder, monkeypatch
):
    evaluated = Event()
    original_fit = ForestClassifier.fit

    def fake_overall_auc(scored):
        evaluated.set()
        return 1.0

    def fit_after_evaluation(*args):
        assert evaluated.wait(120)
        return original_fit(*args)

    monkeypatch.setattr(promotion, "overall_auc", fake_overall_auc)
    monkeypatch.setattr(ForestClassifier, "fit", fit_after_evaluation)
    store = promotion.retrain_and_promote(
        inputs.readings(spark, awkward_folder),
        read_table(spark, awkward_folder, "label_reports"),
        inputs.create_saved_forest_folder(spark, awkward_folder),
        SMALL_FOREST,
    )
    assert store.read("comparison").where("serving").first().model == "current"
