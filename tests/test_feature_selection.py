"""Selecting a feature subset does not require another pass over the training data."""

import pytest
from millwright.models.forest import ForestClassifier
from millwright.models.preprocessing import Preprocessor
from millwright.plans import inputs
from tests.noisy import noisy_features


@pytest.mark.parametrize(
    "features", [["manual_mode", "shift_name", "sensor_1_lag_1"], ["sensor_1_roll_max"]]
)
def test_feature_subset_matches_encoding_from_scratch(spark, features):
    df, spec = noisy_features(spark)
    actual = ForestClassifier.examples(df, spec, None).narrowed(features)
    expected = ForestClassifier.examples(df, spec, None, features=features)
    assert sorted(actual.vectors.collect()) == sorted(expected.vectors.collect())
    assert actual.cuts.tolist() == expected.cuts.tolist()

    def get_fitted_state(preprocessor: Preprocessor) -> tuple:
        categories = preprocessor.categories and sorted(
            preprocessor.categories.collect()
        )
        return (
            preprocessor.inputs,
            preprocessor.scaling,
            preprocessor.category_counts,
            categories,
        )

    assert get_fitted_state(actual.preprocessor) == get_fitted_state(
        expected.preprocessor
    )
