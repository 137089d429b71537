"""Tests for reading CSV exports and JSON requests. All malformed input here is synthetic."""

import gzip
import json
from datetime import datetime
from itertools import count

import pytest
from pyspark.sql import functions as F

from millwright.functions.text import (
    EXTRA_MISSING_MARKERS,
    number_from_text,
    time_from_text,
)
from millwright.jobs.ingest import (
    ingest_csv_folder,
    ingest_csv_lines,
    read_ingested_lines,
)
from millwright.sources import csv
from millwright.sources.requests import parse_requests, select_valid_requests
from millwright.sources.synthetic import generate_demo_readings
from millwright.spec import DEFAULT_SPEC, FeatureSpec
from tests.compare import assert_same_rows, physical_plan, to_pandas
from tests.conditions import settings

SPEC = FeatureSpec(signals=("sensor_1",))
NEW_YEAR = datetime(2023, 1, 1)


def parse_strings(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return dict(df.select("text", parser(F.col("text"))).collect())


def make_file_lines_df(spark, *lines):
    rows = [(1, line_no, text) for line_no, text in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_id LONG, line_no LONG, line_text STRING")


def test_number_parsing(spark):
    valid = {
        "1": 1,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5,
        "1.6819E+02": 168.19,
        "1e-999": 0,
    }
    invalid = [
        "",
        ".",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1.5d",
        "0x1p3",
        "1,5",
        "1\n",
        "\t1",
        "٣",
    ]
    assert parse_strings(
        spark, number_from_text, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_timestamp_parsing(spark):
    valid = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59.000001Z": datetime(2024, 2, 29, 23, 59, 59, 1),
        "2023-01-01T00:00:00.5-05:00": NEW_YEAR.replace(microsecond=500_000),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2023-01-01",
        "2023-1-1 00:00:00",
    ]
    invalid_times = [
        "24:00:00",
        "00:00:60",
        "00:00",
        "00:00:00.",
        "00:00:00.1234567",
        "00:00:00+02",
    ]
    invalid += [f"2023-01-01 {time}" for time in invalid_times]
    assert parse_strings(
        spark, time_from_text, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_timestamp_parsing_with_custom_format(spark):
    expected = {
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "soon": None,
        "1.1.24 1:00": None,
    }
    actual = parse_strings(
        spark, lambda text: time_from_text(text, "dd.MM.yyyy HH:mm"), expected
    )
    assert actual == expected


def test_parse_lines_maps_columns_by_header_and_reports_first_reject_reason(spark):
    expected = {
        '1.0,"Bay 2, saw 12""",x, 7 ,2023-01-01 00:00:00': (
            None,
            'Bay 2, saw 12"',
            7.0,
            1,
        ),
        '"NA", 007,,None,': (None, " 007", None, None),
        "0,M,x,1": ("field_count", None, None, None),
        '0,M,"x,1,': ("field_count", None, None, None),
        "2,M,x,high,noon": ("timestamp", None, None, None),
        "2,M,x,high,": ("sensor_1", None, None, None),
        "0.5,M,x,1,": (SPEC.label, None, None, None),
        '0,M,"' + 'a,""b"" ' * 20_000 + '",1,': (None, "M", 1.0, 0),
    }
    lines = make_file_lines_df(
        spark, f'{SPEC.label},"machine_id",remark,sensor_1,timestamp', *expected, ""
    )
    parsed_df = csv.parse_lines(lines, SPEC).orderBy("line_no")
    actual = parsed_df.select(
        "reject_reason", "machine_id", "sensor_1", SPEC.label
    ).collect()
    assert actual == list(expected.values())


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    (tmp_path / "12.csv").write_text("﻿" + "".join(f"{n}\r\n" for n in range(1, 3001)))
    (tmp_path / "old export.csv.gz").write_bytes(gzip.compress(b"1\n\n3"))
    (tmp_path / "notes.txt").write_text("not an export")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        lines = to_pandas(csv.read_csv_lines(spark, str(tmp_path))).sort_values(
            "line_no"
        )
    csv_lines = lines[lines.file_id == 12]
    gzip_lines = lines[lines.file_id < 0]
    assert (
        csv_lines.line_no.tolist()
        == csv_lines.line_text.map(int).tolist()
        == [*range(1, 3001)]
    )
    assert gzip_lines.line_text.tolist() == ["1", "", "3"] and len(lines) == 3003


def test_ingest_skips_already_loaded_files(spark, tmp_path):
    input_folder = tmp_path / "in box"
    output_folder = str(tmp_path / "output")
    input_folder.mkdir()
    (input_folder / "old.csv.gz").write_bytes(gzip.compress(b"sensor_1\n1"))
    ingest_csv_folder(spark, str(input_folder), output_folder, SPEC)
    (input_folder / "old.csv.gz").write_bytes(b"this is no gzip data")
    (input_folder / "week 2 [north] 100%.csv").write_text("sensor_1\n2")
    readings = ingest_csv_folder(spark, str(input_folder), output_folder, SPEC).read(
        "readings"
    )
    assert sorted(row.sensor_1 for row in readings.collect()) == [1, 2]


def test_same_named_files_in_subfolders_use_their_own_headers(spark, tmp_path):
    files = {"day=1": "sensor_1,sensor_2\n1,2", "day=2": "sensor_2,sensor_1\n2,1"}
    for folder, text in (
        files | {"plain/deeper": "x,sensor_1,sensor_2\n0,1,2"}
    ).items():
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "export.csv").write_text(text)
    rows = csv.parse_lines(
        csv.read_csv_lines(spark, str(tmp_path)), DEFAULT_SPEC
    ).collect()
    assert [(row.line_no, row.sensor_1, row.sensor_2) for row in rows] == [
        (2, 1, 2)
    ] * 3
    assert len({row.file_id for row in rows}) == 3


def test_file_id_is_parsed_for_every_supported_extension(spark, tmp_path):
    file_ids = {"7.csv": 7, "0008.csv": 8, "9.CSV": 9, "10.csv.gz": 10}
    for name in file_ids:
        (tmp_path / name).write_text("unread")
    assert dict(csv.list_csv_files(spark, str(tmp_path)).collect()) == file_ids
    assert csv.read_csv_lines(spark, str(tmp_path / "9.CSV")).collect() == [
        (9, 1, "unread")
    ]
    (tmp_path / "08.csv").write_text("unread")
    with pytest.raises(ValueError, match="0008.csv and 08.csv are both delivery 8"):
        csv.read_csv_lines(spark, str(tmp_path))


def test_ingest_supports_custom_timestamp_format_and_null_markers(spark, tmp_path):
    lines = make_file_lines_df(
        spark, "timestamp,sensor_1", "01/01/2023 00:00,#N/A", "--,NA"
    )
    csv_format = csv.CsvFormat("MM/dd/yyyy HH:mm", (*EXTRA_MISSING_MARKERS, "--"))
    df = read_ingested_lines(
        ingest_csv_lines(lines, str(tmp_path), SPEC, csv_format)
    ).orderBy("line_no")
    assert df.select("reject_reason", "ts").collect() == [
        (None, NEW_YEAR),
        ("sensor_1", None),
    ]


def test_missing_csv_input_raises(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="no CSV input"):
            csv.read_csv_lines(spark, str(folder))


def test_csv_round_trip_preserves_readings(spark, tmp_path):
    id_with_special_chars = F.concat(F.lit(' saw, 12" '), "machine_id")
    readings = generate_demo_readings(spark, rows=300).withColumn(
        "machine_id", id_with_special_chars
    )
    csv.write_csv(readings, str(tmp_path / "export"), DEFAULT_SPEC)
    parsed_df = csv.parse_lines(
        csv.read_csv_lines(spark, str(tmp_path / "export")), DEFAULT_SPEC
    )
    assert_same_rows(
        csv.select_accepted_lines(parsed_df).drop(*csv.LINE_KEYS),
        readings.drop("reading_id"),
    )


def test_infers_feature_types_for_extra_csv_columns(spark):
    header = "timestamp,machine_id,sensor_2,oil level,2nd shift,manual,spare"
    lines = make_file_lines_df(
        spark, header, ",7,1,3,night,TRUE,", ",7,2,3.5,4,false,NA"
    )
    spec = csv.infer_spec(lines, DEFAULT_SPEC)
    extra_columns = ("oil_level", "column_2nd_shift", "manual")
    assert (spec.signals, *spec.numbers, *spec.texts, *spec.flags) == (
        ("sensor_2",),
        *extra_columns,
    )
    actual = (
        csv.parse_lines(lines, spec).orderBy("line_no").select(*extra_columns).collect()
    )
    assert actual == [(3.0, "night", True), (3.5, "4", False)]
    with pytest.raises(ValueError, match="max_columns=3"):
        csv.infer_spec(lines, DEFAULT_SPEC, csv.CsvFormat(max_columns=3))


def make_request_payload(
    time: str = '"2023-01-01T00:00:00"', machine: str = '"M"', rest: str = "4.5"
) -> str:
    return f'{{"timestamp": {time}, "machine_id": {machine}, "sensor_1": {rest}}}'


def parse_payloads(spark, payloads, spec=SPEC) -> list:
    df = spark.createDataFrame(
        list(zip(count(), payloads)), "request_id LONG, payload STRING"
    )
    return parse_requests(df, spec).orderBy("request_id").collect()


def test_equivalent_payloads_parse_to_same_values(spark):
    payloads = [
        f" \n{make_request_payload()}\t",
        make_request_payload(time='"2023-01-01 00:00:00-05:00"'),
        make_request_payload(time="1672531200"),
        make_request_payload(time="1672531200000"),
        make_request_payload(machine='"\\u004d"'),
        make_request_payload(rest='" 45e-1 "'),
        make_request_payload(rest='"high", "sensor_1": 4.5'),
        make_request_payload(
            rest='4.5, "gateway": {"sensor_1": 1, "sensor_1": 2}, "SENSOR_1": 0, "_end": []'
        ),
        make_request_payload(machine='{"a": 1, "a": 2}, "machine_id": "M"'),
    ]
    actual = [
        (row.errors, row.ts, row.machine_id, row.sensor_1)
        for row in parse_payloads(spark, payloads)
    ]
    assert actual == [(None, NEW_YEAR, "M", 4.5)] * len(payloads)


def test_errors_list_every_invalid_field(spark):
    invalid_times = [
        '"1672531200"',
        "1672531200.0",
        "1e9",
        "-1",
        "253402300800000",
        "9" * 30,
        "true",
    ]
    expected = {
        **{make_request_payload(time=time): "timestamp" for time in invalid_times},
        **{
            make_request_payload(machine=m): "machine_id"
            for m in ["7", "null", '["M"]', '{"a": 1, "a": 2}']
        },
        **{
            make_request_payload(rest=r): "sensor_1"
            for r in ['"NaN"', "1e999", "true", '1, "sensor_1": null']
        },
        "{}": "timestamp,machine_id,sensor_1",
    }
    assert {
        row.payload: row.errors for row in parse_payloads(spark, expected)
    } == expected


def test_epoch_above_threshold_is_parsed_as_milliseconds(spark):
    epochs = ["0", "20000000000", "20000000001", "253402300799999"]
    years = [
        row.ts.year
        for row in parse_payloads(
            spark, [make_request_payload(time=epoch) for epoch in epochs]
        )
    ]
    assert years == [1970, 2603, 1970, 9999]


def test_payload_must_be_single_strict_json_object(spark):
    suffixes = [
        " x",
        "}",
        "]",
        ",{}",
        make_request_payload(),
        ',{"_end":"0"}]',
        " // note",
    ]
    payloads = [
        None,
        "",
        "null",
        "7",
        f"[{make_request_payload()}]",
        make_request_payload()[:-1],
        make_request_payload().replace('"', "'"),
    ]
    payloads += [
        make_request_payload(rest=rest)
        for rest in ("NaN", "04.5", "4.5,", '4.5, "note": "a\nb"')
    ]
    payloads += [make_request_payload() + suffix for suffix in suffixes]
    assert [row.errors for row in parse_payloads(spark, payloads)] == ["payload"] * len(
        payloads
    )


def test_requests_must_include_extra_feature_columns(spark):
    spec = FeatureSpec(
        signals=("sensor_1",), numbers=("oil",), texts=("shift",), flags=("manual",)
    )
    full_payload = json.dumps(
        {
            **json.loads(make_request_payload()),
            "oil": 3,
            "shift": "night",
            "manual": True,
        }
    )
    valid, invalid = parse_payloads(spark, [full_payload, make_request_payload()], spec)
    assert (valid.oil, valid.shift, valid.manual, invalid.errors) == (
        3,
        "night",
        True,
        "oil,shift,manual",
    )


def test_filtering_requests_parses_each_payload_once(spark):
    df = spark.createDataFrame(
        [(1, make_request_payload())], "request_id LONG, payload STRING"
    )
    assert (
        physical_plan(select_valid_requests(parse_requests(df, DEFAULT_SPEC))).count(
            "from_json("
        )
        == 1
    )


def test_demo_readings_have_expected_size_and_distribution(spark):
    readings = to_pandas(generate_demo_readings(spark))
    assert len(readings) == 5000
    assert (readings.ts.min(), readings.ts.max()) == (
        NEW_YEAR,
        datetime(2023, 2, 4, 17, 10),
    )
    assert sorted(readings.machine_id.unique()) == ["M1", "M2", "M3", "M4", "M5"]
    assert readings[DEFAULT_SPEC.label].mean() == pytest.approx(0.05, abs=0.01)
    assert readings.sensor_2.isna().mean() == pytest.approx(0.01, abs=0.005)
    assert (readings.sensor_1 >= 200).mean() == pytest.approx(0.005, abs=0.003)
