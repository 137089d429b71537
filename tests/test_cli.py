"""End-to-end CLI tests, from an empty directory through training, scoring and serving."""

import json

import pytest

from millwright.cli import main
from millwright.models.registry import ModelUnavailableError, load_model
from millwright.sources.store import Store
from millwright.sources.synthetic import generate_demo_readings
from tests.compare import assert_same_rows, run_reference_sql


def test_train_on_demo_data_then_score_and_serve(spark, tmp_path, capsys):
    dir_names = ("exports", "requests", "models", "scored", "served")
    exports_dir, requests_dir, models_dir, scored_dir, served_dir = (
        str(tmp_path / name) for name in dir_names
    )
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(json.dumps({"window": 4, "lags": [2]}))
    with pytest.raises(ModelUnavailableError):
        main(["status", models_dir])

    main(["demo-data", str(tmp_path), "--rows", "600"])
    main(
        [
            "train",
            exports_dir,
            models_dir,
            "--trees",
            "5",
            "--spec",
            str(spec_path),
            "--infer-columns",
        ]
    )
    main(["status", models_dir])
    stdout = capsys.readouterr().out
    assert (
        "weighted avg" in stdout and "version 1 (forest_classifier) is ready" in stdout
    )
    assert load_model(spark, models_dir).spec.lags == (2,)
    assert Store(spark, models_dir).read("metrics").first()[:4] == (600, 10, 472, 118)

    main(["score", models_dir, requests_dir, scored_dir])
    main(["serve", models_dir, requests_dir, served_dir])
    streamed_df = Store(spark, served_dir).read("responses").drop("model_version")
    assert_same_rows(streamed_df, Store(spark, scored_dir).read("predictions"))
    assert (
        550
        < streamed_df.count()
        == 600 - Store(spark, served_dir).read("quarantine").count()
    )


def test_train_table_with_string_timestamps_integer_machine_ids_and_no_reading_ids(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    models_dir = str(tmp_path / "models")
    generate_demo_readings(spark, rows=300).selectExpr(
        "date_format(ts, 'dd.MM.yyyy HH:mm') AS timestamp",
        "int(substr(machine_id, 2)) AS machine_id",
        "float(sensor_1) AS sensor_1",
        "double(failure_event_occurred) AS failure_event_occurred",
    ).write.parquet(table_path)
    with pytest.raises(Exception, match="not a time: "):
        main(["train-table", table_path, models_dir])
    main(
        [
            "train-table",
            table_path,
            models_dir,
            "--trees",
            "3",
            "--time-format",
            "dd.MM.yyyy HH:mm",
        ]
    )
    assert load_model(spark, models_dir).preprocessor.category_counts == {
        "machine_id": 5
    }


def test_query_command_writes_result(spark, awkward_folder, tmp_path):
    output_dir = str(tmp_path / "result")
    main(["query", awkward_folder, "drop_audit", "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), run_reference_sql("drop_audit", awkward_folder)
    )
