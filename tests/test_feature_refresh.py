"""A refresh reads only its delivery and writes the changed rows, not all potentially affected ones."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millwright.jobs.feature_refresh import refresh_features, refresh_monthly
from millwright.jobs.feature_table import read_features
from millwright.operators.features import training_features
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, Store
from millwright.spec import FeatureSpec
from tests.compare import assert_same_rows
from tests.conditions import track_scanned_rows
from tests.explained import get_explain_output
from tests.fleet import make_hourly_readings

SPEC = FeatureSpec(signals=("sensor_1",))


def test_late_reading_does_not_rewrite_other_machines(spark, tmp_path):
    readings = make_hourly_readings(spark, 400, 10)
    store = Store(spark, str(tmp_path))
    refresh_features(
        store, "most", readings.where("reading_id NOT BETWEEN 200 AND 206"), SPEC
    )
    refresh_features(store, "one late", readings.where("reading_id = 200"), SPEC)
    written_files = tmp_path.glob("features/write=v2-*/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 35
    ingested = readings.where("reading_id NOT BETWEEN 201 AND 206")
    assert_same_rows(read_features(store), training_features(ingested, SPEC))

    refresh_features(
        store, "many late", readings.where("reading_id BETWEEN 201 AND 206"), SPEC
    )
    assert (store.read("features").count(), store.read("replaced").count()) == (350, 0)
    assert_same_rows(read_features(store), training_features(readings, SPEC))


def test_finding_cells_to_recompute_uses_at_most_one_join(spark, tmp_path, monkeypatch):
    join_counts, original_replace = [], Draft.replace

    def record_join_count(draft, table, df, *args, **kwargs):
        if table == "recomputed":
            join_counts.append(get_explain_output(df).count("Join "))
        original_replace(draft, table, df, *args, **kwargs)

    monkeypatch.setattr(Draft, "replace", record_join_count)
    # The late reading changes the mean imputed for all-null machines, including those in other buckets.
    value = F.expr("IF(machine_id = '0', double(reading_id), NULL)")
    readings = make_hourly_readings(spark, 120, 6).withColumn("sensor_1", value)
    store = Store(spark, str(tmp_path))
    refresh_features(store, "most", readings.where("reading_id != 12"), SPEC, buckets=4)
    refresh_features(store, "late", readings.where("reading_id = 12"), SPEC)

    assert store.read("recomputed").select("_bucket").distinct().count() > 1
    assert_same_rows(read_features(store), training_features(readings, SPEC))
    assert join_counts == [0, 1]


def with_arrival_times(readings, month_count):
    arrival_sql = f"TIMESTAMP_NTZ '2024-03-01' + make_ym_interval(0, int(reading_id % {month_count}))"
    return readings.withColumn("received_at", F.expr(arrival_sql))


def test_monthly_refresh_does_not_rescan_input_per_month(spark, tmp_path):
    readings = materialize(with_arrival_times(make_hourly_readings(spark, 600), 3))
    # Readings with a null machine_id are never stored, so only a scan of the input has 1,000 rows.
    null_key_readings = readings.limit(400).withColumn(
        "machine_id", F.lit(None).cast("string")
    )
    readings = materialize(readings.union(null_key_readings))
    store = Store(spark, str(tmp_path))
    with track_scanned_rows(spark) as initial_scan_counts:
        refresh_monthly(store, readings, SPEC)
    with track_scanned_rows(spark) as rerun_scan_counts:
        refresh_monthly(store, readings, SPEC)

    assert (initial_scan_counts.count(1000), sum(rerun_scan_counts)) == (2, 1000)
    assert (store.version, [*store.notes["deliveries"]]) == (
        3,
        ["2024-03", "2024-04", "2024-05"],
    )
    assert_same_rows(read_features(store), training_features(readings, SPEC))
    with pytest.raises(ValueError, match="other settings"):
        refresh_monthly(store, readings, FeatureSpec(signals=("sensor_2",)))


def test_monthly_batches_preserve_duplicates_and_null_keys(spark, tmp_path):
    spec = FeatureSpec(signals=("oil level",), texts=("shift",))
    edge_case_columns = {
        "machine_id": F.expr("IF(reading_id % 17 = 0, NULL, machine_id)"),
        "ts": F.expr("IF(reading_id % 19 = 0, NULL, ts)"),
        "shift": F.expr("IF(reading_id % 5 = 0, NULL, '')"),
        "oil level": F.col("sensor_1"),
    }
    base_df = with_arrival_times(make_hourly_readings(spark, 120, 3), 2).withColumns(
        edge_case_columns
    )
    readings = base_df.union(base_df.where("reading_id % 7 = 0"))
    store = Store(spark, str(tmp_path))
    refresh_monthly(store, readings, spec)

    assert [row_count for row_count, _ in store.notes["deliveries"].values()] == [
        69,
        69,
    ]
    assert_same_rows(read_features(store), training_features(readings, spec))


def test_empty_input_produces_empty_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    refresh_monthly(store, make_hourly_readings(spark, 0), SPEC)
    assert (read_features(store).count(), store.notes["deliveries"]) == (
        0,
        {"empty": [0, None]},
    )


def test_monthly_refresh_raises_on_null_received_at(spark, tmp_path):
    received_at = F.expr("IF(reading_id = 3, NULL, received_at)")
    readings = make_hourly_readings(spark, 20).withColumn("received_at", received_at)
    with pytest.raises(ValueError, match="without received_at"):
        refresh_monthly(Store(spark, str(tmp_path)), readings, SPEC)
