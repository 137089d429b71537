"""Tests that bagged trees split on weighted Gini impurity regardless of row partitioning."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame

from millwright.models.forest import ForestClassifier, ForestSettings
from millwright.models.registry import ModelUnavailableError, load_model, save_model
from millwright.operators.features import build_point_features
from millwright.operators.skew import GROUP_ROWS_CONF_KEY
from millwright.sources.store import Store
from millwright.spec import DEFAULT_SPEC
from tests.compare import assert_same_rows, to_pandas
from tests.conditions import settings, track_shuffled_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=3)


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    # Synthetic readings with noisy labels that require deep trees.
    readings = spark.range(1_500).selectExpr(
        "id AS reading_id",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "string(id % 20) AS machine_id",
        *(f"double(pmod(hash(id, '{s}'), 1000)) AS {s}" for s in DEFAULT_SPEC.signals),
        f"int(id % 20 = 3 OR pmod(hash(id), 9) = 0) AS {DEFAULT_SPEC.label}",
    )
    return build_point_features(
        readings, DEFAULT_SPEC, "reading_id", DEFAULT_SPEC.label
    )


@pytest.fixture(scope="module")
def examples(rows):
    return ForestClassifier.examples(rows, DEFAULT_SPEC, None)


def test_training_deep_trees_uses_one_shuffle(spark, examples):
    with track_shuffled_rows(spark) as shuffled_row_counts:
        model = ForestClassifier.grow(examples, SMALL_FOREST_SETTINGS)
    assert np.count_nonzero(shuffled_row_counts) == 1
    assert to_pandas(model.forest.nodes).node_depth.max() > 12


def test_distributed_node_splits_match_single_task_splits(spark, examples):
    shallow_settings = replace(SMALL_FOREST_SETTINGS, max_depth=5)
    single_task_model = ForestClassifier.grow(examples, shallow_settings)
    with settings(spark, {GROUP_ROWS_CONF_KEY: 300}):
        distributed_model = ForestClassifier.grow(examples, shallow_settings)
    assert_same_rows(distributed_model.forest.nodes, single_task_model.forest.nodes)


def test_split_gain_equals_weighted_gini_impurity_decrease(examples):
    model = ForestClassifier.grow(
        examples, replace(SMALL_FOREST_SETTINGS, min_leaf_rows=20)
    )
    nodes = to_pandas(model.forest.nodes).set_index(["tree_no", "id"])
    failure_share, (negative_weight, positive_weight) = (
        nodes.failure_share,
        examples.class_weights,
    )
    node_weight = nodes["size"] / (
        failure_share / positive_weight + (1 - failure_share) / negative_weight
    )
    nodes["impurity"] = 2 * node_weight * failure_share * (1 - failure_share)
    splits = nodes[nodes.slot >= 0]
    left, right = (
        nodes.loc[[(t, 2 * n + side) for t, n in splits.index]] for side in (0, 1)
    )
    child_totals = (
        left[["size", "impurity"]].to_numpy() + right[["size", "impurity"]].to_numpy()
    )
    assert (
        splits["size"].tolist() == child_totals[:, 0].tolist()
        and nodes["size"].min() >= 20
    )
    np.testing.assert_allclose(
        splits.gain, splits.impurity - child_totals[:, 1], atol=1e-9
    )


@pytest.mark.parametrize("kept", ["tree_no > 0", "id != 3"])
def test_load_model_rejects_forest_with_missing_nodes(spark, examples, tmp_path, kept):
    store = Store(spark, str(tmp_path))
    save_model(store, ForestClassifier.grow(examples, SMALL_FOREST_SETTINGS))
    with store.update() as transaction:
        transaction.replace("trees", store.read("trees").where(kept))
    with pytest.raises(ModelUnavailableError, match="cannot be read"):
        load_model(spark, store.folder, store.version)
