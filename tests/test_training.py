"""Tests for training jobs: model quality, data leakage and preserving saved models on failure."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.jobs import forecasting
from millwright.jobs.training import build_split_features, train_model
from millwright.models.forest import ForestClassifier, ForestSettings
from millwright.models.life import LifeRegressor
from millwright.models.node_forest import NodeForest
from millwright.models.preprocessing import (
    VECTOR_COLUMN,
    Preprocessor,
    build_design_matrix,
)
from millwright.models.registry import ModelUnavailableError, load_model, save_model
from millwright.operators.features import build_point_features, training_features
from millwright.operators.split import split_train_test
from millwright.plans import inputs, training
from millwright.sources.store import Store
from millwright.sources.tables import read_table, table_path
from millwright.spec import DEFAULT_SPEC
from tests.compare import assert_same_rows, run_reference_sql, pairwise_auc, to_pandas
from tests.conditions import stop_before_publishing

LABEL = DEFAULT_SPEC.label
# For tests of the training workflow. Model quality tests use the default forest settings.
SMALL_FOREST = ForestSettings(trees=10, max_depth=4)


def compute_auc(predictions: pd.DataFrame) -> float:
    return pairwise_auc(predictions[LABEL], predictions.probability_failure)


def held_out(query_name: str, folder: str) -> pd.DataFrame:
    return run_reference_sql(query_name, folder).to_pandas().query("split == 'test'")


@pytest.fixture(scope="module")
def trained(spark, medium_folder, tmp_path_factory) -> Store:
    return train_model(
        inputs.readings(spark, medium_folder), str(tmp_path_factory.mktemp("model"))
    )


def test_sensor_features_dominate_feature_importance(spark, trained):
    model = load_model(spark, trained.folder)
    importances = model.importances()
    assert (model.spec, model.forest.getNumTrees, model.forest.getMaxDepth()) == (
        DEFAULT_SPEC,
        100,
        30,
    )
    assert set(importances) == set(DEFAULT_SPEC.features) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert (
        sum(
            importance
            for name, importance in importances.items()
            if name.startswith("sensor_")
        )
        > 0.6
    )


def test_importances_rank_every_feature(spark, awkward_folder, tmp_path):
    readings = inputs.readings(spark, awkward_folder).withColumn(
        "pressure_setting", F.lit(0.1)
    )
    readings.write.parquet(table_path(str(tmp_path), "sensor_readings"))
    actual = to_pandas(training.feature_importance(spark, str(tmp_path)))
    ranked = actual.sort_values(["importance", "feature"], ascending=[False, True])
    assert ranked.importance_rank.tolist() == [*range(1, 45)]
    assert actual.importance.sum() == pytest.approx(1)
    assert (
        actual.importance[actual.feature.str.startswith("pressure")].tolist() == [0] * 8
    )


def test_predictions_are_independent_of_test_labels_and_partitioning(
    spark, awkward_folder, tmp_path
):
    readings = inputs.readings(spark, awkward_folder)
    test_ids = held_out("split_by_machine", awkward_folder).reading_id.tolist()
    flipped_label = F.when(
        F.col("reading_id").isin(test_ids), 1 - F.col(LABEL)
    ).otherwise(F.col(LABEL))
    baseline_df, perturbed_df = (
        train_model(df, str(tmp_path), settings=SMALL_FOREST, split_by="machine")
        .read("predictions")
        .drop(LABEL)
        for df in (readings, readings.withColumn(LABEL, flipped_label).repartition(5))
    )
    assert sorted(to_pandas(baseline_df).reading_id) == sorted(test_ids)
    assert_same_rows(baseline_df, perturbed_df)


def test_failed_training_preserves_previous_model(spark, awkward_folder, tmp_path):
    readings = inputs.readings(spark, awkward_folder)
    folder = str(tmp_path)
    with pytest.raises(ValueError, match="both classes"):
        train_model(readings.withColumn(LABEL, F.lit(0)), folder)
    assert not list(tmp_path.iterdir())
    with pytest.raises(ModelUnavailableError, match="no model"):
        load_model(spark, folder)

    save_model(Store(spark, folder), inputs.load_saved_forest(spark, awkward_folder))
    with stop_before_publishing():
        train_model(readings, folder, settings=SMALL_FOREST)
    assert isinstance(load_model(spark, folder), NodeForest)

    for part_file in tmp_path.glob("nodes/*/*.parquet"):
        part_file.write_bytes(b"damaged for the test")
    with pytest.raises(ModelUnavailableError, match="cannot be read"):
        load_model(spark, folder)


@pytest.mark.parametrize(
    ("column", "value", "message"),
    [
        ("feature", "'vibration'", "missing features: vibration"),
        ("left_id", "-1L", "child is absent"),
        ("right_id", "node_id", "not below it"),
        ("tree_no", "0", "exactly one root"),
    ],
)
def test_rejects_invalid_node_table(spark, awkward_folder, column, value, message):
    nodes = read_table(spark, awkward_folder, "forest_nodes").withColumn(
        column, F.expr(value)
    )
    with pytest.raises(ValueError, match=message):
        NodeForest(nodes, DEFAULT_SPEC)


def test_null_and_unseen_categories_are_scored(
    spark, awkward_folder, as_if_huge, tmp_path
):
    readings, spec = inputs.extended_readings(spark, awkward_folder)
    store = train_model(readings, str(tmp_path), spec, SMALL_FOREST, split_by="machine")
    predictions = to_pandas(store.read("predictions"))
    test_stats = store.read("splits").where("split = 'test'").first()
    assert (
        test_stats.unseen_machines > 0
        and test_stats.row_count == predictions.probability_failure.count()
    )
    assert compute_auc(predictions) > 0.8
    roles = store.notes["roles"]
    assert roles["categorical"] == ["machine_id", "shift_name", "product_code"]
    assert roles["passed_through"] == ["manual_mode"]
    assert "spindle_rpm" in roles["numeric"] and "sensor_3" not in roles["numeric"]


def test_forecaster_predicts_upcoming_failures(spark, medium_folder):
    predictions = to_pandas(training.forecast_failures(spark, medium_folder))
    assert (predictions.warning == (predictions.probability_soon > 0.5)).all()
    assert pairwise_auc(predictions.fails_soon, predictions.probability_soon) > 0.75


def test_predicted_remaining_life_correlates_with_actual(spark, medium_folder):
    predictions = to_pandas(training.remaining_life_regression(spark, medium_folder))
    assert (predictions.predicted_readings >= 1).all()
    ranks = predictions[["readings_to_failure", "predicted_readings"]].dropna().rank()
    assert ranks.corr().iloc[0, 1] > 0.3


def test_life_regressor_matches_ridge_regression_with_one_hot_machine_ids(
    spark, small_folder
):
    pdf = (
        run_reference_sql("training_features", small_folder)
        .drop_columns("ts")
        .to_pandas()
    )
    pdf["life"] = 1 + pdf.sensor_1.abs() * pdf.groupby("machine_id").ngroup()
    features = spark.createDataFrame(pa.Table.from_pandas(pdf))
    actual = to_pandas(
        LifeRegressor.fit(features, DEFAULT_SPEC, "life").score(
            features, ["reading_id"]
        )
    )

    numeric_features = pdf[list(DEFAULT_SPEC.numeric_features)]
    scaled = (
        (numeric_features - numeric_features.mean()) / numeric_features.std(ddof=0)
    ).clip(-3, 3)
    x = np.column_stack([np.ones(len(pdf)), scaled, pd.get_dummies(pdf.machine_id)])
    l2_penalty = np.diag([0, *[100] * (x.shape[1] - 1)])
    expected = np.exp(
        x @ np.linalg.solve(x.T @ x + l2_penalty, x.T @ np.log(pdf.life))
    ).clip(1)
    np.testing.assert_allclose(
        pdf.merge(actual).predicted_readings, expected, rtol=1e-8
    )


def test_reloaded_life_estimator_reproduces_predictions(
    spark, awkward_folder, tmp_path
):
    readings = inputs.readings(spark, awkward_folder)
    store = forecasting.train_life_estimator(readings, str(tmp_path))
    predictions = store.read("predictions").select("reading_id", "predicted_readings")
    features = training_features(readings, DEFAULT_SPEC).join(
        predictions, "reading_id", "left_semi"
    )
    assert_same_rows(
        load_model(spark, str(tmp_path)).score(features, ["reading_id"]), predictions
    )


def test_high_cardinality_machine_ids_are_one_hot_encoded(spark, tmp_path):
    num_machines = 600
    readings = spark.range(3 * (num_machines + 1)).selectExpr(
        "id AS reading_id",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "string(id DIV 3) AS machine_id",
        *(
            f"double(id % {7 + n}) AS {signal}"
            for n, signal in enumerate(DEFAULT_SPEC.signals)
        ),
        f"int(id % 5 = 0) AS {LABEL}",
    )
    features = build_point_features(readings, DEFAULT_SPEC, "reading_id", LABEL)
    train_df = features.where("machine_id != '0'")
    save_model(
        Store(spark, str(tmp_path)),
        ForestClassifier.fit(train_df, DEFAULT_SPEC, SMALL_FOREST),
    )
    model = load_model(spark, str(tmp_path))
    assert model.forest.numFeatures == 43 + num_machines

    model_vectors, design_matrix = (
        np.array(
            [
                row[VECTOR_COLUMN].toArray()
                for row in encoded_df.orderBy("reading_id").collect()
            ]
        )
        for encoded_df in (
            model.preprocessor.with_vector(features),
            build_design_matrix(
                features, Preprocessor.fit(train_df, DEFAULT_SPEC), DEFAULT_SPEC
            ),
        )
    )
    np.testing.assert_allclose(model_vectors, design_matrix, atol=1e-7)
    assert (
        model_vectors[:, 43:].sum(axis=1).tolist() == [0] * 3 + [1] * 3 * num_machines
    )
    assert model_vectors[:, 43:].sum(axis=0).tolist() == [3] * num_machines


def test_fit_with_row_limit_is_deterministic_and_scores_every_test_row(
    spark, awkward_folder
):
    train_df, test_df = split_train_test(
        build_split_features(inputs.readings(spark, awkward_folder), DEFAULT_SPEC)
    )
    examples = ForestClassifier.examples(train_df, DEFAULT_SPEC, 100)
    weight_by_class = dict(examples.vectors.groupBy("_target").sum("_weight").collect())
    assert examples.vectors.count() == 100 < train_df.count()
    assert weight_by_class == pytest.approx({0: 50, 1: 50})
    full_preprocessor = Preprocessor.fit(train_df, DEFAULT_SPEC)
    assert examples.preprocessor.category_counts == full_preprocessor.category_counts
    assert examples.preprocessor.scaling["sensor_1"] == pytest.approx(
        full_preprocessor.scaling["sensor_1"]
    )

    bounded_settings = replace(SMALL_FOREST, max_fit_rows=100)
    predictions = ForestClassifier.grow(examples, bounded_settings).score(
        test_df, ["reading_id"]
    )
    refit_predictions = ForestClassifier.fit(
        train_df.repartition(5), DEFAULT_SPEC, bounded_settings
    ).score(test_df, ["reading_id"])
    assert predictions.dropna().count() == test_df.count()
    assert_same_rows(predictions, refit_predictions)
