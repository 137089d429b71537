"""Test queries on small synthetic datasets against results computed by hand, without SQL."""

import json
from datetime import datetime, timedelta
from math import log, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.plans import evaluation, exploration
from millwright.sources.tables import STREAM_SCHEMAS
from millwright.spec import DEFAULT_SPEC

LABEL = DEFAULT_SPEC.label
SCHEMAS = STREAM_SCHEMAS | {
    "sensor_csv_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "forest_nodes": """node_id BIGINT, tree_no INT, node_depth INT, is_leaf BOOLEAN, feature STRING,
        threshold DOUBLE, left_id BIGINT, right_id BIGINT, failure_share DOUBLE""",
}
# Tree 0 splits on sensor_1 > 5, then on machine_id = A. Tree 1 splits on a lag feature.
FOREST = [
    (1, 0, 0, False, "sensor_1", 5, 2, 3, 0.4),
    (2, 0, 1, True, "", 0, 2, 2, 0.1),
    (3, 0, 1, False, "machine_id=A", 0.5, 4, 5, 0.7),
    (4, 0, 2, True, "", 0, 4, 4, 0.5),
    (5, 0, 2, True, "", 0, 5, 5, 0.9),
    (6, 1, 0, False, "sensor_1_lag_1", 7, 7, 8, 0.6),
    (7, 1, 1, True, "", 0, 7, 7, 0.5),
    (8, 1, 1, True, "", 0, 8, 8, 1.0),
]


def timestamp_at(minutes: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def readings(minutes, **columns) -> list[dict]:
    """Build sensor readings for machine A; each keyword argument supplies one column's values."""
    return [
        {
            "reading_id": i,
            "machine_id": "A",
            "ts": timestamp_at(minute),
            "received_at": timestamp_at(minute),
        }
        | {name: values[i] for name, values in columns.items()}
        for i, minute in enumerate(minutes)
    ]


def make_requests(*machine_value_pairs) -> list[dict]:
    payloads = (
        {
            "timestamp": str(timestamp_at(0)),
            "machine_id": machine_id,
            **dict.fromkeys(DEFAULT_SPEC.signals, value),
        }
        for machine_id, value in machine_value_pairs
    )
    return [
        {
            "request_id": i,
            "received_at": timestamp_at(i),
            "payload": json.dumps(payload),
        }
        for i, payload in enumerate(payloads)
    ]


def score_log(*entries) -> list[tuple]:
    """Build score log rows from (version, case_id, minute, score, label) tuples."""
    return [
        (
            i,
            case_id,
            version,
            "A",
            timestamp_at(minute),
            score,
            label,
            timestamp_at(minute),
        )
        for i, (version, case_id, minute, score, label) in enumerate(entries)
    ]


@pytest.fixture
def result(spark, tmp_path):
    """Provide a query runner that returns the selected columns as sorted rows with doubles rounded."""

    def run_query(query, columns: str, **tables) -> list[tuple]:
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            rows = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        result_df = (
            query(spark, str(tmp_path)).select(columns.split()).orderBy(columns.split())
        )
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in r)
            for r in result_df.collect()
        ]

    return run_query


def test_computes_rolling_one_hour_statistics(result):
    rows = readings([0, 30, 60, 60, 200], sensor_1=[1, 3, 5, None, None])
    columns = "reading_id window_readings sensor_1_hour_mean sensor_1_hour_std sensor_1_hour_max"
    expected_std = round(sqrt(2), 9)
    assert result(
        exploration.time_window_statistics, columns, sensor_readings=rows
    ) == [
        (0, 1, 1, None, 1),
        (1, 2, 2, expected_std, 3),
        (2, 3, 4, expected_std, 5),
        (3, 3, 4, expected_std, 5),
        (4, 1, None, None, None),
    ]


def test_resamples_to_ten_minute_intervals_with_forward_fill(result):
    rows = readings([0, 11, 12], sensor_1=[1, 2, None], sensor_2=[7, None, None])
    columns = "grid_ts new_readings sensor_1 sensor_2"
    assert result(exploration.resample_ten_minutes, columns, sensor_readings=rows) == [
        (timestamp_at(0), 1, 1, 7),
        (timestamp_at(10), 0, 1, 7),
        (timestamp_at(20), 2, 2, 7),
        *((timestamp_at(minute), 0, 2, 7) for minute in (30, 40, 50)),
        *((timestamp_at(minute), 0, 2, None) for minute in (60, 70)),
    ]


def test_detects_stuck_and_silent_sensor_runs(result):
    silent_values = [1, None, float("nan"), None, float("inf"), None, 1]
    rows = readings(
        range(7),
        sensor_1=[4] * 6 + [5],
        sensor_2=silent_values,
        sensor_3=[2] * 4 + [3] * 3,
    )
    columns = "signal first_reading_id kind end_ts readings value"
    assert result(exploration.stuck_sensor_runs, columns, sensor_readings=rows) == [
        ("sensor_1", 0, "stuck", timestamp_at(5), 6, 4),
        ("sensor_2", 1, "silent", timestamp_at(5), 5, None),
    ]


def test_computes_failure_episodes_and_machine_reliability(result):
    rows = readings(
        [0, 60, 90, 120, 180, 300, 330, 600], **{LABEL: [0, 1, None, 1, 0, 1, 0, 1]}
    )
    columns = "episode_no first_reading_id end_ts readings recovered_ts"
    assert result(exploration.failure_episodes, columns, sensor_readings=rows) == [
        (1, 1, timestamp_at(120), 2, timestamp_at(180)),
        (2, 5, timestamp_at(300), 1, timestamp_at(330)),
        (3, 7, timestamp_at(600), 1, None),
    ]
    columns = "readings failures episodes mean_hours_between mean_hours_to_recover"
    assert result(exploration.machine_reliability, columns) == [(7, 4, 3, 3.25, 1.25)]


def test_computes_warning_lead_time_per_failure_episode(result):
    series = [
        (0, 0.9, 0),
        (40, 0.9, 0),
        (70, 0.5, 0),
        (90, 0.6, 0),
        (100, 0.2, 1),
        (110, 0.7, 1),
    ]
    series += [(120, 0.1, 0), (130, 0.5, 1)]
    log_rows = score_log(*(("v", i, *entry) for i, entry in enumerate(series)))
    columns = "first_score_id detected warnings lead_seconds"
    actual = result(evaluation.warning_lead_times, columns, score_log=log_rows)
    assert actual == [(4, True, 2, 3600), (7, False, 0, None)]


def test_computes_psi_for_daily_request_drift(result):
    # Each bin holds 10% of the baseline. Five requests fall in the last bin, giving smoothed
    # proportions of 0.55 for that bin and 0.05 for each of the others.
    tables = {
        "sensor_readings": readings(range(10), sensor_1=range(1, 11)),
        "scoring_requests": make_requests(*[("A", 9.5)] * 5, ("A", "high")),
    }
    expected_psi = round(0.45 * log(5.5) + 9 * 0.05 * log(2), 9)
    actual = result(
        exploration.request_drift,
        "signal requests request_mean baseline_mean psi",
        **tables,
    )
    assert actual == [("sensor_1", 5, 9.5, 5.5, expected_psi)]


def test_computes_threshold_curve(result):
    entries = [(0.9, 1), (0.6, 0), (0.3, 1), (0.3, 0), (0.1, 0), (0.1, 0), (None, 1)]
    log_rows = score_log(*(("v", i, i, *entry) for i, entry in enumerate(entries)))
    columns = "threshold tp fp recall false_positive_rate is_best"
    assert result(
        evaluation.threshold_curve, columns, score_log=[*log_rows, log_rows[0]]
    ) == [
        (0.1, 2, 4, 1, 1, False),
        (0.3, 2, 2, 1, 0.5, False),
        (0.6, 1, 1, 0.5, 0.25, False),
        (0.9, 1, 0, 0.5, 0, True),
    ]


def test_compares_model_versions_on_shared_cases(result):
    labels = [1, 1, 0, 0]
    scores = {"a": [0.9, 0.4, 0.4, 0.6], "b": [0.8, 0.7, 0.6, 0.9]}
    entries = [
        (v, i, i, score, labels[i]) for v in scores for i, score in enumerate(scores[v])
    ]
    log_rows = score_log(("a", 0, 0, 0.1, 1), ("a", 9, 9, 0.9, 1), *entries)
    columns = (
        "version_a cases both_right only_a_right only_b_right both_wrong auc_a auc_b"
    )
    actual = result(evaluation.model_version_comparison, columns, score_log=log_rows)
    assert actual == [("a", 4, 1, 1, 1, 1, 0.625, 0.5)]
