"""Generate a small dataset of valid edge-case rows.

All data is synthetic, including the malformed lines and payloads. The data is skewed: one machine
has over a third of the readings, many of them with identical or null timestamps.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.spec import DEFAULT_SPEC

SIGNALS = DEFAULT_SPEC.signals
LABEL = DEFAULT_SPEC.label
HOT_MACHINE = "busy"
# IDs that differ only in case, spacing or Unicode form, or that sort differently in UTF-16.
MACHINES = [
    "M10",
    "M2",
    "m2",
    " M2",
    "",
    "007",
    "\xe9",
    "é",
    "Ａ",
    "\U0001f527",
    "mute",
]
# DST starts on this day in the test session's time zone: 02:00 jumps to 03:00.
START = datetime(2024, 3, 10, 1, 0)

_COLUMN_TYPES = {
    **dict.fromkeys(
        [*SIGNALS, "oil_level", "score", "threshold", "failure_share"], pa.float64()
    ),
    **dict.fromkeys([LABEL, "spindle_rpm", "tree_no", "node_depth"], pa.int32()),
    **dict.fromkeys(
        ["ts", "received_at", "reported_at", "logged_at"], pa.timestamp("us")
    ),
}


def to_arrow_table(rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the fleet dataset's column types."""
    return pa.table(
        {c: pa.array([row[c] for row in rows], _COLUMN_TYPES.get(c)) for c in rows[0]}
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all seven tables to ``folder``."""
    rng = Random(seed)
    readings = _make_readings(rng)
    tables = {
        "sensor_readings": readings,
        "extended_readings": [
            _make_extended_reading(rng, reading) for reading in _make_readings(rng)
        ],
        "sensor_csv_lines": _make_csv_lines(rng, readings),
        "scoring_requests": _make_requests(rng, readings),
        "label_reports": _make_reports(rng, readings),
        "score_log": _make_score_log(rng),
        "forest_nodes": _make_forest_nodes(rng),
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rng.sample(rows, len(rows))), folder / f"{name}.parquet"
        )


def _make_timestamps(rng: Random, count: int) -> list[datetime]:
    gaps = [
        0,
        0,
        0.000001,
        90.5,
        600,
        600,
        600,
        1800,
        3600,
        3600.000001,
        86400,
        86400 * 9,
    ]
    timestamps = [START]
    while len(timestamps) < count:
        use_short_gap = len(timestamps) < 15
        timestamps.append(
            timestamps[-1]
            + timedelta(seconds=rng.choice(gaps[:8] if use_short_gap else gaps))
        )
    return timestamps


def _make_series(
    rng: Random, machine_id: str | None, timestamps: list[datetime | None]
) -> list[dict]:
    rows, label = [], 0
    for i, ts in enumerate(timestamps):
        label = 1 - label if rng.random() < (0.4 if label else 0.15) else label
        values = {
            signal: round(rng.gauss(50 + 25 * label, 10), 1) for signal in SIGNALS
        }
        if i % 60 in range(20, 34):
            values["sensor_1"] = 0.1
        if i % 70 < 12 or machine_id == "mute":
            values["sensor_3"] = rng.choice([None, nan])
        if i % 50 in range(40, 46):
            values["sensor_2"] = rng.choice([0.0, -0.0])
        if rng.random() < 0.15:
            values[rng.choice(SIGNALS)] = rng.choice([None, nan, inf, -inf, 900.0])
        delay = timedelta(seconds=rng.choice([0, 0, 0, 0, 1, 7200, 86400 * 25]))
        rows.append(
            {
                "ts": ts,
                "machine_id": machine_id,
                **values,
                LABEL: label if rng.random() < 0.92 else rng.choice([None, 2, -1]),
                "received_at": min(
                    max(ts or START, START) + delay, datetime(2024, 5, 31)
                ),
            }
        )
    return rows


def _make_readings(rng: Random) -> list[dict]:
    clock_resets = [datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(2000, 1, 1)]
    tied_timestamps = [START + timedelta(minutes=90)] * 40
    rows = _make_series(
        rng,
        HOT_MACHINE,
        [*clock_resets, *_make_timestamps(rng, 130), *tied_timestamps, *[None] * 20],
    )
    for machine_id, count in zip(
        [*MACHINES, None], [60, 45, 6, 5, 25, 1, 20, 20, 15, 15, 40, 8]
    ):
        rows += _make_series(rng, machine_id, _make_timestamps(rng, count))
    # IDs above 2**53 lose precision if they are ever cast to floating point.
    ids = rng.sample([*range(-100, 200), *range(2**60, 2**60 + 300)], len(rows))
    return [{"reading_id": reading_id, **row} for reading_id, row in zip(ids, rows)]


def _make_extended_reading(rng: Random, reading: dict) -> dict:
    return {
        "record_id": reading["reading_id"],
        **{c: reading[c] for c in ("ts", "machine_id", *SIGNALS) if c != "sensor_3"},
        "oil_level": reading["sensor_3"],
        "spindle_rpm": rng.choice([None, 900, 1500]),
        "shift_name": rng.choice([None, "", "night", "Night"]),
        "product_code": (
            "new" if (reading["ts"] or START).month > 5 else rng.choice("AB")
        ),
        "manual_mode": rng.choice([None, True, False]),
        LABEL: reading[LABEL],
    }


def _make_csv_lines(rng: Random, readings: list[dict]) -> list[dict]:
    standard_header = ["timestamp", "machine_id", *SIGNALS, LABEL]
    alternate_header = [*standard_header[:4], "note", "flag", "count", LABEL]
    headers = [
        standard_header,
        standard_header[::-1],
        alternate_header,
        ["spare", "Timestamp"],
    ]
    dirty_values = [
        "",
        "NA",
        '"null"',
        "1.0",
        " 1e0 ",
        "2",
        "1e999",
        "0x1",
        '"4,5"',
        '"',
        '"a""b"',
    ]
    lines = []
    for file_id, (header, count) in enumerate(zip(headers, [150, 40, 40, 0]), start=1):
        file_lines = [
            ",".join(f'"{name}"' if file_id == 2 else name for name in header)
        ]
        for reading in rng.choices(readings, k=count):
            ts = reading["ts"] and reading["ts"] + timedelta(days=rng.choice([0, 0, 1]))
            row = {
                **reading,
                "timestamp": ts,
                "note": "ok",
                "flag": "TRUE",
                "count": "+7",
            }
            fields = [
                rng.choice(dirty_values) if rng.random() < 0.03 else row[c]
                for c in header
            ]
            file_lines.append(",".join(map(str, fields)))
        file_lines += ["", file_lines[0], file_lines[-1], " "] if count else []
        for line_no, text in enumerate(file_lines, start=1):
            lines.append({"file_id": file_id, "line_no": line_no, "line_text": text})
    return lines


def _make_requests(rng: Random, readings: list[dict]) -> list[dict]:
    dirty_values = [
        None,
        "",
        " 4.5",
        "NaN",
        nan,
        True,
        [1],
        {"v": 1},
        1710037800,
        -1,
        1710037800.0,
    ]
    payloads = [
        None,
        "",
        "null",
        "[]",
        "{}",
        "ping",
        '{"machine_id": "M',
        '{"a": 1} x',
        '{"a":1,}',
    ]
    for reading in rng.choices([row for row in readings if row["ts"]], k=160):
        ts = reading["ts"] + timedelta(seconds=rng.choice([0, 1, 10**8]))
        body = {
            "timestamp": ts.isoformat() + rng.choice(["", "Z", "-05:00"]),
            "machine_id": rng.choice([reading["machine_id"]] * 9 + ["stranger"]),
            **{signal: round(rng.gauss(60, 20), 1) for signal in SIGNALS},
        }
        for field in rng.sample(sorted(body), rng.choice([0, 0, 0, 0, 0, 1, 2])):
            body[field] = rng.choice(dirty_values)
        payloads.append(json.dumps(body, indent=rng.choice([None, 1])))
    timestamps = _make_timestamps(rng, len(payloads))
    return [
        {"request_id": request_id, "received_at": ts, "payload": payload}
        for request_id, (ts, payload) in enumerate(zip(timestamps, payloads))
    ]


def _make_reports(rng: Random, readings: list[dict]) -> list[dict]:
    week = 7 * 86400
    delays = [-3600.000001, -3600, 0, 0, 500, week, week + 0.000001]
    reports = [
        {
            "report_id": report_id,
            "reading_id": rng.choice([reading["reading_id"]] * 8 + [None, 10**6]),
            LABEL: rng.choice([0, 0, 1, 1, None, 2]),
            "reported_at": reading["received_at"]
            + timedelta(seconds=rng.choice(delays)),
        }
        for report_id, reading in enumerate(
            rng.choices(readings, k=90) + readings[5:6] * 45
        )
    ]
    return reports + rng.choices(reports, k=20)


def _make_score_log(rng: Random) -> list[dict]:
    entries = []
    series = [
        _make_series(rng, m, _make_timestamps(rng, n))
        for m, n in ((HOT_MACHINE, 150), ("", 40), ("M2", 30))
    ]
    for case_id, case in enumerate(row for rows in series for row in rows):
        for version in ["coarse", "fine", rng.choice(["fine", "Fine", "Fine"]), "calm"]:
            score = min(1.0, rng.random() * 0.7 + 0.4 * (case[LABEL] == 1))
            if version == "calm" and (score > 0.2 or case[LABEL] == 1):
                continue
            score = round(score, 1) if version == "coarse" else score
            entries.append(
                {
                    "score_id": len(entries),
                    "case_id": case_id,
                    "model_version": version,
                    "machine_id": case["machine_id"],
                    "ts": case["ts"],
                    "score": score if rng.random() < 0.95 else None,
                    LABEL: case[LABEL],
                    "logged_at": case["received_at"],
                }
            )
    return entries + rng.choices(entries, k=60)


def _make_forest_nodes(rng: Random) -> list[dict]:
    features = [
        *DEFAULT_SPEC.numeric_features,
        "machine_id=busy",
        "machine_id=",
        "machine_id=\xe9",
    ]
    nodes = []

    def build_subtree(tree_no: int, depth: int) -> int:
        is_leaf = tree_no == 0 or depth == 4 or (depth > 0 and rng.random() < 0.2)
        feature = "" if is_leaf else rng.choice(features + features[-3:] * 3)
        # Offset mean and stddev thresholds so that floating-point error cannot decide a split.
        offset = 0.000123 if feature.endswith(("_mean", "_std")) else 0.0
        base_threshold = (
            0.5 if "=" in feature else 3 if feature in ("month", "day_of_week") else 55
        )
        node = {
            "node_id": 1000 - len(nodes),
            "tree_no": tree_no,
            "node_depth": depth,
            "is_leaf": is_leaf,
            "feature": feature,
            "threshold": (12 if feature.endswith(("_std", "_day")) else base_threshold)
            + offset,
            "failure_share": rng.random(),
        }
        nodes.append(node)
        for child_key in ("left_id", "right_id"):
            node[child_key] = (
                node["node_id"] if is_leaf else build_subtree(tree_no, depth + 1)
            )
        return node["node_id"]

    for tree_no in range(6):
        build_subtree(tree_no, 0)
    return nodes
