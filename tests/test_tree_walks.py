"""Tree traversal on binned features reaches the same leaves as traversal on raw values."""

import numpy as np

from millwright.functions.splits import BinnedForest, predict_failure_probability
from millwright.models.forest import ForestClassifier, ForestSettings
from millwright.models.preprocessing import COMPACT_COLUMN
from tests.noisy import noisy_features


def test_binned_predictions_match_raw_traversal_for_boundary_values(spark):
    examples = ForestClassifier.examples(*noisy_features(spark), None)
    forest = ForestClassifier.grow(examples, ForestSettings(trees=3)).forest
    nodes = {(node.tree_no, node.id): node for node in forest.nodes.collect()}
    features = np.array([row[COMPACT_COLUMN] for row in examples.vectors.collect()])
    rng = np.random.default_rng(0)
    for feature_idx, thresholds in enumerate(examples.cuts):
        boundary_values = [
            *thresholds,
            *np.nextafter(thresholds, np.inf),
            -np.inf,
            np.nan,
        ]
        features[:, feature_idx] = rng.choice(boundary_values, len(features))

    def predict_tree(tree_no: int, row: np.ndarray) -> float:
        node = nodes[tree_no, 1]
        n_numeric = len(examples.cuts)
        while node.slot >= 0:
            go_right = (
                row[node.slot] > node.cut
                if node.slot < n_numeric
                else node.slot in row[n_numeric:]
            )
            node = nodes[tree_no, 2 * node.id + int(go_right)]
        return node.failure_share

    expected = [
        np.mean([predict_tree(tree_no, row) for tree_no in range(3)])
        for row in features
    ]
    assert (
        predict_failure_probability(
            BinnedForest(*forest._walks.value), features
        ).tolist()
        == expected
    )
