"""Test imputation, features, splits and preprocessing on a series small enough to verify by hand."""

from dataclasses import replace
from datetime import datetime, timedelta
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.models.preprocessing import (
    VECTOR_COLUMN,
    Preprocessor,
    balanced_class_weight,
    count_by_class,
)
from millwright.operators import features
from millwright.operators.impute import impute, build_machine_series, profile_nulls
from millwright.operators.rolling import add_history_features
from millwright.operators.skew import GROUP_ROWS_CONF_KEY
from millwright.operators.split import assign_holdout
from millwright.plans import inputs
from millwright.spec import DEFAULT_SPEC, FeatureSpec
from tests.compare import assert_same_rows, physical_plan, to_pandas
from tests.conditions import settings, track_shuffled_rows

SPEC = FeatureSpec(signals=("sensor_1",))


@pytest.fixture(scope="module")
def readings(spark):
    machines = [
        (
            "A",
            23,
            [None, 2, None, 4, 6, nan, 8, 10, 12, 14, 16, 100],
            {6: None, 8: 1, 11: 1},
        ),
        ("B", 0, [5] * 7, {6: 1}),
        ("C", 12, [None, None], {}),
    ]
    rows = []
    for machine, hour, values, labels in machines:
        for step, value in enumerate(values):
            ts = datetime(2023, 1, 1, hour) + timedelta(minutes=10 * step)
            rows.append(
                (
                    len(rows) + 1,
                    machine,
                    ts,
                    value and float(value),
                    labels.get(step, 0),
                )
            )
    schema = "reading_id LONG, machine_id STRING, ts TIMESTAMP_NTZ, sensor_1 DOUBLE"
    return spark.createDataFrame(rows, f"{schema}, {SPEC.label} INT")


def test_imputation_rolling_statistics_and_lags(readings):
    history = add_history_features(impute(readings, SPEC), SPEC)
    rows = history.select("reading_id", "sensor_1", *SPEC.history_features).collect()
    actual = {row[0]: row[1:] for row in rows}
    mean_after_fills = 217 / 19
    expected = {
        1: (2, 2, None, 2, 2, None, None, None),
        4: (4, 2.5, 1, 2, 4, 2, 2, None),
        6: (6, 3.666667, 1.966384, 2, 6, 6, 2, 2),
        8: (10, 5, 3.023716, 2, 10, 8, 6, 2),
        11: (16, 8, 4.898979, 2, 16, 14, 10, 6),
        12: (100, 17.8, 29.218715, 2, 100, 16, 12, 8),
        18: (5, 5, 0, 5, 5, 5, 5, 5),
        20: (*[mean_after_fills] * 2, None, *[mean_after_fills] * 2, None, None, None),
    }
    for reading_id, values in expected.items():
        assert actual[reading_id] == pytest.approx(values, abs=1e-6)


def test_machine_and_time_holdouts_select_different_rows(readings):
    features_df = features.training_features(readings, SPEC)
    assert sorted(row.reading_id for row in features_df.collect()) == [
        6,
        8,
        9,
        10,
        11,
        12,
        18,
        19,
    ]
    for split_method, expected_ids in (("machine", {18, 19}), ("time", {11, 12})):
        test = assign_holdout(features_df, SPEC, split_method).where("split = 'test'")
        assert {row.reading_id for row in test.collect()} == expected_ids


@pytest.mark.parametrize(
    ("window", "lags", "kept"), [(3, (2,), 14), (2, (), 17), (2, (8,), 4)]
)
def test_window_and_lags_are_configurable(readings, window, lags, kept):
    spec = replace(SPEC, window=window, lags=lags)
    rows = features.training_features(readings, spec).collect()
    assert len(rows) == features.drop_audit(readings, spec).first().rows_kept == kept
    (last_row,) = (row for row in rows if row.reading_id == 12)
    assert last_row.sensor_1_roll_mean == pytest.approx(
        sum([14, 16, 100][-window:]) / window
    )


@pytest.mark.parametrize("window", [20, 144])
def test_long_windows_span_block_boundaries(spark, awkward_folder, as_if_huge, window):
    spec = replace(SPEC, window=window, lags=(window,))
    history = add_history_features(
        build_machine_series(inputs.readings(spark, awkward_folder), spec), spec
    )
    actual = to_pandas(history).sort_values(["machine_id", "ts", "reading_id"])
    values = actual.groupby("machine_id").sensor_1
    expected = (
        values.rolling(window, min_periods=1)
        .agg(["mean", "std", "min", "max"])
        .droplevel(0)
    )
    expected["lag"] = values.shift(window)
    np.testing.assert_allclose(
        actual[list(spec.history_features)], expected.loc[actual.index], atol=1e-8
    )


def test_imputation_is_idempotent(readings):
    imputed = impute(readings, SPEC).rows.select(readings.columns)
    assert_same_rows(impute(imputed, SPEC).rows.select(readings.columns), imputed)


def test_entirely_missing_signal_yields_no_training_rows(readings):
    spec = FeatureSpec(signals=("sensor_1", "sensor_2"))
    missing_signal_df = readings.withColumn("sensor_2", F.lit(nan))
    assert features.training_features(missing_signal_df, spec).isEmpty()
    assert features.drop_audit(missing_signal_df, spec).first() == (21, 0, 0, 1, 20, 0)
    missing_after = {
        row.column_name: row.missing_after
        for row in profile_nulls(missing_signal_df, spec).collect()
    }
    assert (missing_after["sensor_1"], missing_after["sensor_2"]) == (0, 21)


def test_constant_signal_has_exact_mean_and_zero_stddev(readings):
    features_df = features.training_features(
        readings.withColumn("sensor_1", F.lit(0.1)), SPEC
    )
    assert set(
        features_df.select("sensor_1_roll_mean", "sensor_1_roll_std").collect()
    ) == {(0.1, 0)}


@pytest.mark.parametrize("group_rows", [10**6, 300])
def test_feature_job_uses_one_full_shuffle(spark, medium_folder, group_rows):
    readings = inputs.readings(spark, medium_folder)
    group_sizes = [size for _, size in readings.groupBy("machine_id").count().collect()]
    with settings(spark, {GROUP_ROWS_CONF_KEY: max(group_rows, max(group_sizes) // 2)}):
        with track_shuffled_rows(spark) as shuffle_counts:
            features_df = features.training_features(readings, DEFAULT_SPEC)
            features_df.write.format("noop").mode("append").save()
    # Splitting a hot key requires a sample and one extra shuffle of that machine's rows only.
    assert sum(count > 0.9 * sum(group_sizes) for count in shuffle_counts) == 1
    assert sum(shuffle_counts) < (1.01 if group_rows > sum(group_sizes) else 1.5) * sum(
        group_sizes
    )
    assert "Python" not in physical_plan(features_df) and "Arrow" not in physical_plan(
        features_df
    )


def test_alignment_error_lists_missing_features(readings):
    features_df = features.build_point_features(readings, SPEC)
    assert tuple(features_df.columns) == SPEC.features
    with pytest.raises(ValueError, match="missing features: month, sensor_1_lag_3"):
        features.align_features(features_df.drop("sensor_1_lag_3", "month"), SPEC)


def test_feature_roles_are_inferred_from_schema(spark):
    ddl = "ts TIMESTAMP_NTZ, machine_id INT, sensor_2 FLOAT, a INT, b STRING, c BOOLEAN"
    spec = DEFAULT_SPEC.adapted_to(StructType.fromDDL(ddl))
    assert spec == FeatureSpec(
        signals=("sensor_2",), numbers=("a",), texts=("b",), flags=("c",)
    )
    assert FeatureSpec.from_dict(spec.to_dict()) == spec
    assert len(DEFAULT_SPEC.features) == 44


@pytest.mark.parametrize(
    "wrong",
    [
        {"signals": ()},
        {"window": 1},
        {"lags": (0,)},
        {"key": "a b"},
        {"texts": ("twice",), "flags": ("twice",)},
    ],
)
def test_feature_spec_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        FeatureSpec(**wrong)


def test_feature_names_map_to_unique_valid_column_names():
    names = (
        "oil level",
        "oil_level",
        "position",
        "Month",
        "2nd",
        "sensor_1_lag_1",
        "Oil_Level",
    )
    spec = FeatureSpec(numbers=names)
    assert spec.numbers[:5] == (
        "oil_level_",
        "oil_level",
        "position_",
        "Month_",
        "column_2nd",
    )
    assert len({name.lower() for name in spec.features}) == len(spec.features)
    assert tuple(map(spec.field_name, spec.numbers)) == names
    assert FeatureSpec.from_dict(spec.to_dict()) == replace(spec) == spec


def test_vector_order_is_scaled_numeric_then_sorted_one_hot_then_boolean(spark):
    spec = FeatureSpec(signals=("rising", "constant"), flags=("manual",))
    schema = "rising INT, constant INT, machine_id STRING, manual BOOLEAN"
    train = spark.createDataFrame(
        [(1, 5, "B", True), (2, 5, "", True), (3, 5, "B", True)], schema
    )
    rows = [
        (3, 9, "", True),
        (2, 5, "B", False),
        (2, 5, "new", None),
        (2, 5, None, True),
    ]
    preprocessor = Preprocessor.fit(train, spec, train.columns)
    encoded = preprocessor.with_vector(spark.createDataFrame(rows, schema)).collect()
    assert {
        row.machine_id: row[VECTOR_COLUMN].toArray().tolist() for row in encoded
    } == {
        "": pytest.approx([1.224745, 4, 1, 0, 1]),
        "B": [0, 0, 0, 1, 0],
        "new": [0, 0, 0, 0, 0],
        None: [0, 0, 0, 0, 1],
    }


def test_balanced_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 4, "label INT")
    weight = balanced_class_weight("label", count_by_class(df, "label"))
    assert dict(df.select("label", weight).collect()) == pytest.approx(
        {0: 10 / 12, 1: 1.25}
    )
