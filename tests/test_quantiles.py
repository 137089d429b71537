"""Exact quartile computation keeps task sizes bounded regardless of value cardinality."""

from pyspark.sql import functions as F

from millwright.operators.distributions import unpivot_non_null_signals, signal_outliers
from millwright.operators.quantiles import rank_values
from millwright.operators.skew import GROUP_ROWS_CONF_KEY, TASK_ROWS_CONF_KEY
from millwright.sources.tables import table_path
from millwright.spec import DEFAULT_SPEC
from tests.compare import assert_same_rows, run_reference_sql
from tests.conditions import settings
from tests.fleet import make_hourly_readings


def test_ranking_keeps_partition_sizes_bounded(spark):
    values = unpivot_non_null_signals(
        make_hourly_readings(spark, 4_000, 200), DEFAULT_SPEC, "machine_id"
    )
    with settings(spark, {TASK_ROWS_CONF_KEY: 500}):
        ranked = rank_values(values, ["machine_id", "signal"])
        partition_ids = (
            ranked.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert partition_ids.value_counts().max() < 1_000


def test_outliers_match_reference_with_skewed_values(spark, tmp_path):
    stuck_signal = F.expr(
        "IF(reading_id % 3 = 0, sensor_1, IF(reading_id % 5 = 0, 0D, -0D))"
    )
    readings = make_hourly_readings(spark, 1_200).withColumn("sensor_1", stuck_signal)
    readings.write.parquet(table_path(str(tmp_path), "sensor_readings"))
    with settings(spark, {TASK_ROWS_CONF_KEY: 500, GROUP_ROWS_CONF_KEY: 100}):
        outliers = signal_outliers(readings, DEFAULT_SPEC)
        assert_same_rows(outliers, run_reference_sql("signal_outliers", str(tmp_path)))
