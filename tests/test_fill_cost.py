"""Fill values and lookback padding for a hot key's blocks are computed in a single scan."""

from pyspark.sql import functions as F

from millwright.operators.features import training_features
from millwright.operators.skew import GROUP_ROWS_CONF_KEY
from millwright.sources.scratch import materialize
from millwright.spec import DEFAULT_SPEC
from tests.compare import assert_same_rows
from tests.conditions import track_scanned_rows, settings
from tests.fleet import make_hourly_readings


def test_splitting_hot_keys_adds_one_scan(spark):
    readings = materialize(make_hourly_readings(spark, 6_000))

    def count_full_scans(group_rows: int) -> int:
        with settings(spark, {GROUP_ROWS_CONF_KEY: group_rows}), track_scanned_rows(
            spark
        ) as scan_counts:
            training_features(readings, DEFAULT_SPEC).write.format("noop").mode(
                "append"
            ).save()
        return sum(count >= 6_000 for count in scan_counts)

    assert count_full_scans(800) == count_full_scans(4_000) + 1


def test_blockwise_imputation_matches_unsplit_with_gaps_null_keys_and_duplicates(spark):
    edge_case_sql = {
        "machine_id": "IF(reading_id % 31 = 0, NULL, machine_id)",
        "ts": "IF(reading_id % 37 = 0, NULL, ts)",
        "sensor_1": "IF(reading_id IN (400, 402, 404, 801), reading_id, NULL)",
        "sensor_2": "IF(reading_id BETWEEN 100 AND 900, NULL, sensor_2)",
        "sensor_3": "IF(machine_id = '0', double('NaN'), sensor_3)",
    }
    base_df = make_hourly_readings(spark, 1_200, 2).withColumns(
        {c: F.expr(sql) for c, sql in edge_case_sql.items()}
    )
    readings = materialize(base_df.union(base_df.where("reading_id % 9 = 0")))
    expected = training_features(readings, DEFAULT_SPEC).toArrow()
    # Cover blocks shorter than the lookback window and blocks several times longer.
    for group_rows in (32, 400):
        with settings(spark, {GROUP_ROWS_CONF_KEY: group_rows}):
            assert_same_rows(training_features(readings, DEFAULT_SPEC), expected)
