"""Query plans that run the streaming jobs over all available data in the data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.plans import inputs
from millwright.sources.scratch import create_scratch_folder
from millwright.sources.store import Store
from millwright.sources.tables import read_stream, table_path
from millwright.streaming import alerts, history, labels, readings, requests
from millwright.streaming.sink import Sink


def _read_table_stream(
    spark: SparkSession, data_folder: str, table: str = "sensor_readings"
) -> DataFrame:
    return read_stream(spark, table_path(data_folder, table), table)


def _run_until_caught_up(
    spark: SparkSession, start: Callable[..., StreamingQuery], *inputs
) -> Store:
    """Run a streaming job with a scratch sink until all available input is processed."""
    sink = Sink(create_scratch_folder(spark, "stream"))
    start(*inputs, sink).awaitTermination()
    return Store(spark, sink.output_folder)


def stream_score_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each valid request on arrival with the saved forest."""
    model_folder = inputs.create_saved_forest_folder(spark, data_folder)
    output_folder = create_scratch_folder(spark, "stream")
    source_path = table_path(data_folder, "scoring_requests")
    requests.serve(spark, model_folder, source_path, output_folder).awaitTermination()
    return Store(spark, output_folder).read("responses").drop("model_version")


def stream_request_health(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count requests and validation errors in one-hour sliding windows to detect faulty clients."""
    requests_stream = _read_table_stream(spark, data_folder, "scoring_requests")
    return (
        _run_until_caught_up(spark, requests.start_request_health, requests_stream)
        .read("windows")
        .drop("date")
    )


def stream_history_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute rolling and lag features for incoming readings and flag late arrivals."""
    store = _run_until_caught_up(
        spark, history.start_history_features, _read_table_stream(spark, data_folder)
    )
    return store.read("features")


def stream_score_with_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score incoming readings with the saved forest, using each machine's actual history."""
    forest = inputs.load_saved_forest(spark, data_folder)
    readings_stream = _read_table_stream(spark, data_folder)
    return _run_until_caught_up(
        spark, history.start_history_scoring, forest, readings_stream
    ).read("predictions")


def stream_ingest_readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate readings by machine and timestamp, keeping the first to arrive."""
    store = _run_until_caught_up(
        spark, readings.start_ingest, _read_table_stream(spark, data_folder)
    )
    return store.read("readings").drop("date")


def stream_hourly_rollup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate signal statistics and failure counts per machine and hour, including late data."""
    store = _run_until_caught_up(
        spark, readings.start_hourly_rollup, _read_table_stream(spark, data_folder)
    )
    return readings.compute_hourly_rollup(store)


def stream_machine_state(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one state row per machine, with its latest known values and last failure."""
    store = _run_until_caught_up(
        spark, readings.start_machine_state, _read_table_stream(spark, data_folder)
    )
    return store.read("machines").drop("bucket")


def stream_reporting_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Detect reporting gaps longer than one hour per machine, including gaps still open."""
    store = _run_until_caught_up(
        spark, readings.start_reporting_gaps, _read_table_stream(spark, data_folder)
    )
    return store.read("gaps").drop("is_open")


def stream_risk_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Emit one alert per model version, machine and high-risk incident."""
    store = _run_until_caught_up(
        spark,
        alerts.start_risk_alerts,
        _read_table_stream(spark, data_folder, "score_log"),
    )
    return store.read("alerts").drop("date")


def stream_label_join(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join incoming readings to the labels that technicians report within the following week."""
    streams = _read_table_stream(spark, data_folder), _read_table_stream(
        spark, data_folder, "label_reports"
    )
    return (
        _run_until_caught_up(spark, labels.start_label_join, *streams)
        .read("examples")
        .drop("date")
    )
