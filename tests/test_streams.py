"""Tests that streaming matches batch results regardless of micro-batch boundaries and restarts."""

from collections.abc import Callable, Iterable
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from millwright.models.registry import ModelUnavailableError
from millwright.plans import inputs
from millwright.sources.files import HadoopFileSystem
from millwright.sources.store import Store
from millwright.sources.tables import read_stream
from millwright.streaming import history, labels, readings, requests
from millwright.streaming.sink import Sink
from tests.compare import assert_same_rows, run_reference_sql
from tests.conditions import stop_before_publishing

ARRIVAL_TIME_COLUMNS = {
    "sensor_readings": "received_at",
    "scoring_requests": "received_at",
    "label_reports": "reported_at",
    "score_log": "logged_at",
}
PERIOD_BOUNDARIES = [
    datetime.min,
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 4, 3),
    datetime.max,
]


class StreamInputFeeder:
    """Copies a dataset into streaming source folders, one arrival-time period at a time."""

    def __init__(self, spark, data_folder: str, folder: Path) -> None:
        self.spark = spark
        self.data_folder = data_folder
        self.folder = folder
        self.sink = Sink(str(folder / "output"), merge_every=2)

    def path(self, table: str) -> str:
        return str(self.folder / f"{table}.parquet")

    def stream(self, table: str = "sensor_readings"):
        return read_stream(self.spark, self.path(table), table)

    def deliver(
        self, period: int, tables: Iterable[str] = tuple(ARRIVAL_TIME_COLUMNS)
    ) -> None:
        start, end = list(pairwise(PERIOD_BOUNDARIES))[period]
        for table in tables:
            arrival_column = ARRIVAL_TIME_COLUMNS[table]
            rows = pq.read_table(f"{self.data_folder}/{table}.parquet")
            period_rows = rows.filter(
                (pc.field(arrival_column) >= start) & (pc.field(arrival_column) < end)
            )
            staging_path = Path(self.path(table), "_landing")
            staging_path.parent.mkdir(exist_ok=True)
            pq.write_table(period_rows, staging_path)
            staging_path.rename(staging_path.with_name(f"{period}.parquet"))

    def run_with_stops(self, start_query: Callable) -> Store:
        """Process three periods, injecting failures before and just after the second one commits."""
        self.deliver(0)
        start_query().awaitTermination()
        self.deliver(1)
        with stop_before_publishing():
            start_query().awaitTermination()
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="too late"
        ):
            patch.setattr(
                HadoopFileSystem,
                "publish_text",
                _fail_after(HadoopFileSystem.publish_text),
            )
            start_query().awaitTermination()
        self.deliver(2)
        start_query().awaitTermination()
        start_query().awaitTermination()
        store = Store(self.spark, self.sink.output_folder)
        assert store.version == store.notes["batch"] + 1 >= 3
        return store


def _fail_after(func: Callable) -> Callable:
    def wrapper(*args: object) -> None:
        func(*args)
        raise OSError("stopped too late to tell Spark")

    return wrapper


@pytest.fixture
def inbox(spark, awkward_folder, tmp_path) -> StreamInputFeeder:
    return StreamInputFeeder(spark, awkward_folder, tmp_path)


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (readings.start_machine_state, "machines"),
        (readings.start_reporting_gaps, "last_arrivals"),
    ],
)
def test_single_reading_rewrites_only_one_bucket(spark, inbox, start, table):
    inbox.deliver(0, ["sensor_readings"])
    start(inbox.stream(), Sink(inbox.sink.output_folder), buckets=4).awaitTermination()
    files_before = set(Store(spark, inbox.sink.output_folder).read(table).inputFiles())
    is_later_reading = (pc.field("received_at") >= PERIOD_BOUNDARIES[1]) & pc.field(
        "ts"
    ).is_valid()
    rows = pq.read_table(f"{inbox.data_folder}/sensor_readings.parquet")
    reading = rows.filter(is_later_reading & pc.field("machine_id").is_valid()).slice(
        0, 1
    )
    pq.write_table(reading, f"{inbox.path('sensor_readings')}/1.parquet")
    start(
        inbox.stream(), Sink(inbox.sink.output_folder), buckets=999
    ).awaitTermination()

    machines = Store(spark, inbox.sink.output_folder).read(table)
    files_after = set(machines.inputFiles())
    assert (
        len({Path(file).parent for file in files_after - files_before}) == 1
        and files_after & files_before
    )
    assert (
        machines.where("bucket < 4").count()
        == machines.select("machine_id").distinct().count()
    )


def test_hourly_rollup_counts_late_readings_once(inbox):
    store = inbox.run_with_stops(
        lambda: readings.start_hourly_rollup(inbox.stream(), inbox.sink)
    )
    expected = run_reference_sql("stream_hourly_rollup", inbox.data_folder)
    assert_same_rows(readings.compute_hourly_rollup(store), expected)


def test_max_bytes_per_batch_splits_backlog_into_micro_batches(spark, inbox):
    for period in range(3):
        inbox.deliver(period)
    path = inbox.path("sensor_readings")
    stream_df = read_stream(spark, path, "sensor_readings", max_bytes_per_batch=1)
    readings.start_ingest(stream_df, inbox.sink).awaitTermination()
    store = Store(spark, inbox.sink.output_folder)
    expected = run_reference_sql("stream_ingest_readings", inbox.data_folder)
    assert store.version == 3
    assert_same_rows(store.read("readings").drop("date"), expected)


def test_sink_compacts_small_files_while_streaming(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_index in range(13):
        pq.write_table(
            pa.table({"id": [file_index]}), tmp_path / f"in/{file_index}.parquet"
        )
    reader = spark.readStream.schema("id LONG").option("maxFilesPerTrigger", 1)

    def process_batch(batch_df, draft):
        draft.append("plain", batch_df)
        draft.append("parted", batch_df.selectExpr("id", "id % 2 = 0 AS even"), "even")
        draft.append("empty", batch_df.where("id < 0"))

    sink = Sink(str(tmp_path / "out"), merge_every=3)
    sink.start(reader.parquet(str(tmp_path / "in")), process_batch).awaitTermination()
    store = Store(spark, sink.output_folder)
    assert sorted(store.read("plain").collect()) == [(i,) for i in range(13)]
    assert sorted(store.read("parted").collect()) == [
        (i, i % 2 == 0) for i in range(13)
    ]
    assert store.read("empty").collect() == []
    # Compaction leaves three files, covering nine, three and one micro-batches.
    assert (
        len(store.read("plain").inputFiles())
        == len(store.read("empty").inputFiles())
        == 3
    )
    assert len(store.read("parted").inputFiles()) <= 5
    assert Store(spark, sink.output_folder, version=8).read("plain").count() == 8


def test_serve_raises_when_model_is_missing(spark, inbox):
    with pytest.raises(ModelUnavailableError):
        requests.serve(
            spark, inbox.path("absent"), inbox.path("none"), inbox.sink.output_folder
        )


def test_emits_open_gaps_immediately_and_rejects_new_checkpoint(spark, inbox):
    inbox.deliver(0)
    inbox.deliver(1)
    readings.start_reporting_gaps(inbox.stream(), inbox.sink).awaitTermination()
    gaps = Store(spark, inbox.sink.output_folder).read("gaps")
    assert gaps.where("is_open").count() > 0
    assert_same_rows(
        gaps.drop("is_open"),
        run_reference_sql("stream_reporting_gaps", str(inbox.folder)),
    )

    new_checkpoint_sink = Sink(
        inbox.sink.output_folder, str(inbox.folder / "new checkpoint")
    )
    with pytest.raises(Exception, match="another checkpoint"):
        readings.start_reporting_gaps(
            inbox.stream(), new_checkpoint_sink
        ).awaitTermination()


@pytest.mark.parametrize(
    ("start", "sources"),
    [
        (history.start_history_features, ["sensor_readings"]),
        (readings.start_reporting_gaps, ["sensor_readings"]),
        (labels.start_label_join, ["sensor_readings", "label_reports"]),
    ],
)
def test_out_of_order_rows_are_quarantined(spark, inbox, caplog, start, sources):
    for period in (1, 0):
        inbox.deliver(period)
        start(*map(inbox.stream, sources), inbox.sink).awaitTermination()
    out_of_order_df = Store(spark, inbox.sink.output_folder).read("out_of_order")
    arrival_times = [
        time for (time,) in out_of_order_df.select("received_at").dropna().collect()
    ]
    assert (
        arrival_times
        and max(arrival_times) < PERIOD_BOUNDARIES[1]
        and "out of arrival order" in caplog.text
    )
