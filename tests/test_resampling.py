"""Resampling shuffles the input readings rather than the much larger output grid."""

import pytest

from millwright.operators.skew import GROUP_ROWS_CONF_KEY, TASK_ROWS_CONF_KEY
from millwright.operators.temporal import resample
from millwright.sources.tables import table_path
from millwright.spec import DEFAULT_SPEC
from tests.compare import assert_same_rows, run_reference_sql
from tests.conditions import settings, track_shuffled_rows
from tests.fleet import make_hourly_readings


@pytest.mark.parametrize("size", [600, 1_200])
def test_partition_count_scales_with_input_size(spark, tmp_path, size):
    readings = make_hourly_readings(spark, size)
    readings.write.parquet(table_path(str(tmp_path), "sensor_readings"))
    with settings(spark, {TASK_ROWS_CONF_KEY: 300}), track_shuffled_rows(
        spark
    ) as shuffle_counts:
        resampled = resample(readings, DEFAULT_SPEC)
        assert_same_rows(
            resampled, run_reference_sql("resample_ten_minutes", str(tmp_path))
        )
    assert sum(shuffle_counts) < 1.2 * size
    assert resampled.rdd.getNumPartitions() >= 6 * size // 300


def test_single_interval_burst_split_across_blocks_matches_reference(spark, tmp_path):
    readings = make_hourly_readings(spark, 600)
    burst = readings.selectExpr(
        "* EXCEPT (ts)", "least(ts, TIMESTAMP_NTZ '2024-01-05') AS ts"
    )
    burst.write.parquet(table_path(str(tmp_path), "sensor_readings"))
    with settings(spark, {GROUP_ROWS_CONF_KEY: 32}):
        assert_same_rows(
            resample(burst, DEFAULT_SPEC),
            run_reference_sql("resample_ten_minutes", str(tmp_path)),
        )
