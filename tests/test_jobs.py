"""Jobs that update stored tables are order-independent, resumable and idempotent."""

import gzip

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millwright.jobs import deliveries, feature_refresh, feature_table
from millwright.models.registry import ModelUnavailableError
from millwright.operators.features import training_features
from millwright.plans import inputs
from millwright.sources.csv import CsvFormat
from millwright.sources.store import Store
from millwright.sources.tables import read_table, table_path
from millwright.spec import FeatureSpec
from tests.compare import assert_same_rows, run_reference_sql
from tests.conditions import settings, stop_before_publishing


def test_feature_table_matches_reference_after_each_delivery(
    spark, awkward_folder, tmp_path
):
    readings = inputs.readings(spark, awkward_folder)
    store = Store(spark, str(tmp_path / "table"))
    # Rows arrive late throughout; sensor_3 is missing at first, then present for one machine, then most.
    delivery_index = F.expr("""CASE WHEN ts < '2024-01-01' THEN 3
                          WHEN sensor_3 IS NULL OR isnan(sensor_3) THEN pmod(reading_id, 2)
                          WHEN machine_id = 'M10' THEN 1 ELSE 2 END""")
    for i in range(4):
        delivery = readings.where(delivery_index == i)
        feature_refresh.refresh_features(store, f"d{i}", delivery, buckets=3)
        ingested = readings.where(delivery_index <= i).toArrow()
        pq.write_table(ingested, tmp_path / "sensor_readings.parquet")
        expected = run_reference_sql("training_features", str(tmp_path))
        assert_same_rows(feature_table.read_features(store), expected)

    # The last delivery has two readings from a clock reset. They affect that machine's first week
    # and, via mean imputation, the machines that never report sensor_3; nothing else is recomputed.
    recomputed = store.read("recomputed").where("NOT mean_filled")
    assert [row.machine_id for row in recomputed.collect()] == ["busy"] * 3


def test_no_duplicates_when_first_value_equals_imputed_mean(spark, tmp_path):
    spec = FeatureSpec(signals=("sensor_1",))
    store = Store(spark, str(tmp_path))
    readings = spark.range(18).selectExpr(
        "id AS reading_id",
        "IF(id < 8, 'steady', 'mute at first') AS machine_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(IF(id = 16, 30, 0), int(id)) AS ts",
        "IF(id < 8 OR id = 16, 5D, NULL) AS sensor_1",
        "0 AS failure_event_occurred",
    )
    for delivery_filter in ("reading_id < 16", "reading_id = 16", "reading_id = 17"):
        feature_refresh.refresh_features(
            store, delivery_filter, readings.where(delivery_filter), spec
        )
    assert_same_rows(
        feature_table.read_features(store), training_features(readings, spec)
    )


def test_refresh_resumes_mid_month_and_skips_applied_deliveries(
    spark, awkward_folder, tmp_path
):
    readings = inputs.readings(spark, awkward_folder)
    early_march = readings.where("received_at < '2024-03-10 03:00:00'")
    assert 0 < early_march.count() < readings.where("month(received_at) = 3").count()
    feature_refresh.refresh_monthly(Store(spark, str(tmp_path)), early_march)
    with stop_before_publishing():
        feature_refresh.refresh_monthly(Store(spark, str(tmp_path)), readings)
    store = Store(spark, str(tmp_path))
    feature_refresh.refresh_monthly(store, readings)
    feature_refresh.refresh_monthly(store, readings)

    assert (store.version, [*store.notes["deliveries"]]) == (
        4,
        ["2024-03", "2024-04", "2024-05"],
    )
    expected = run_reference_sql("training_features", awkward_folder)
    assert_same_rows(feature_table.read_features(store), expected)
    with pytest.raises(ValueError, match="other settings"):
        feature_refresh.refresh_features(
            store, "next", early_march, FeatureSpec(window=5)
        )


def test_scores_csv_folder_with_custom_format(spark, awkward_folder, tmp_path):
    inbox = tmp_path / "inbox"
    header = "timestamp,machine_id,sensor_1\n"
    inbox.mkdir()
    (inbox / "7.csv").write_text(
        header + "".join(f"03/25/2024 08:0{n},new,{n}\n" for n in range(7))
    )
    late_csv = f"{header}03/25/2024 08:06,new,ERR\nERR,new,1\n03/25/2024 08:07,new,high"
    (inbox / "10.csv.gz").write_bytes(gzip.compress(late_csv.encode()))
    folders = [
        str(inbox),
        table_path(awkward_folder, "sensor_readings"),
        str(tmp_path / "none"),
    ]
    csv_format = CsvFormat("MM/dd/yyyy HH:mm", ("ERR",))
    with pytest.raises(ModelUnavailableError):
        deliveries.score_csv_folder(spark, *folders, str(tmp_path / "out"), csv_format)
    folders[2] = inputs.create_saved_forest_folder(spark, awkward_folder)
    store = deliveries.score_csv_folder(
        spark, *folders, str(tmp_path / "out"), csv_format
    )

    rows = store.read("predictions").orderBy("ts").collect()
    assert [(row.file_id, row.line_no) for row in rows] == [
        *((7, n) for n in range(2, 8)),
        (10, 2),
    ]
    assert [row.prediction is None for row in rows] == [True] * 5 + [False] * 2
    assert {row.reject_reason for row in store.read("quarantine").collect()} == {
        "no_key",
        "sensor_1",
    }
