"""The holdout boundary is computed exactly, without shuffling the surrounding rows."""

import pytest

from millwright.operators import split
from millwright.sources.scratch import materialize
from millwright.spec import DEFAULT_SPEC
from tests.conditions import track_scanned_rows, track_shuffled_rows
from tests.fleet import make_hourly_readings


@pytest.mark.parametrize("position", [1, 150, 330, 480, 600])
def test_key_at_position_is_exact_with_ties_and_nulls(spark, monkeypatch, position):
    monkeypatch.setattr(split, "_KEYS_TO_SORT", 64)
    value_sql = (
        "CASE WHEN id % 3 = 0 THEN 300 WHEN id != 7 THEN id * 37 % 601 END AS value"
    )
    df = spark.range(0, 600, 1, 3).selectExpr(value_sql)
    sorted_keys = sorted((row.value is None, row.value) for row in df.collect())
    key = split.find_key_at_position(df, ["value"], position, len(sorted_keys))
    assert tuple(df.select(key).first()[0]) == sorted_keys[position - 1]


@pytest.mark.parametrize("by", split.SPLIT_METHODS)
def test_holdout_shuffles_one_summary_row_per_partition(spark, by):
    readings = make_hourly_readings(spark, 60_001)
    with track_shuffled_rows(spark) as shuffle_counts:
        train, _ = split.split_train_test(
            split.assign_holdout(readings, DEFAULT_SPEC, by)
        )
    assert max(shuffle_counts) <= readings.rdd.getNumPartitions()
    assert train.count() == 48_000


@pytest.mark.parametrize("by", split.SPLIT_METHODS)
def test_boundary_counts_and_lookup_share_one_scan(spark, by):
    readings = materialize(make_hourly_readings(spark, 60_001))
    with track_scanned_rows(spark) as scan_counts:
        train, _ = split.split_train_test(
            split.assign_holdout(readings, DEFAULT_SPEC, by)
        )
    assert sum(scan_counts) == 3 * 60_001
    assert train.count() == 48_000


@pytest.mark.parametrize("position", [1, 2, 150, 330, 480, 599, 600])
def test_small_candidate_range_gives_exact_key_with_duplicates_and_nulls(
    spark, monkeypatch, position
):
    monkeypatch.setattr(split, "_KEYS_TO_SORT", 200)
    value_sql = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 100 != 7 THEN string(id % 200) END AS value"
    df = spark.range(0, 600, 1, 3).selectExpr(value_sql)
    sorted_keys = sorted((row.value is None, row.value) for row in df.collect())
    key = split.find_key_at_position(df, ["value"], position, len(sorted_keys))
    assert tuple(df.select(key).first()[0]) == sorted_keys[position - 1]
