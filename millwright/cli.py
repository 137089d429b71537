"""Failure prediction for machine fleets: train, score, ingest and analyse with Spark."""

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.text import MISSING_MARKERS
from millwright.jobs import (
    feature_refresh,
    feature_table,
    ingest,
    promotion,
    scoring,
    training,
)
from millwright.jobs.deliveries import score_csv_folder
from millwright.jobs.export import export_forest
from millwright.models.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from millwright.models.node_forest import NodeForest
from millwright.models.registry import ServingModel, load_model, save_model
from millwright.operators.split import SPLIT_METHODS
from millwright.plans.catalog import get_query_catalog
from millwright.sources.csv import CsvFormat, write_csv
from millwright.sources.requests import readings_to_requests
from millwright.sources.store import Store
from millwright.sources.synthetic import generate_demo_readings
from millwright.sources.tables import normalize_readings, read_stream
from millwright.spec import DEFAULT_SPEC, FeatureSpec
from millwright.streaming import history, readings
from millwright.streaming.requests import serve
from millwright.streaming.retraining import retrain_and_serve
from millwright.streaming.sink import Sink

Command = Callable[[SparkSession, argparse.Namespace], None]

_TRAINING_REPORTS = ("missing_values", "splits", "metrics", "classification_report")
_STREAMING_JOBS = {
    "ingest": readings.start_ingest,
    "hourly-rollup": readings.start_hourly_rollup,
    "machine-state": readings.start_machine_state,
    "reporting-gaps": readings.start_reporting_gaps,
    "history-features": history.start_history_features,
}


def _generate_demo_data(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write made-up readings to <folder>/exports as CSV and to <folder>/requests as requests."""
    synthetic_df = generate_demo_readings(spark, args.rows, args.machines)
    write_csv(synthetic_df, f"{args.folder}/exports", DEFAULT_SPEC)
    readings_to_requests(synthetic_df, DEFAULT_SPEC).write.parquet(
        f"{args.folder}/requests"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save the failure classifier from CSV exports."""
    store = training.train_from_csv_folder(
        spark,
        args.csv_folder,
        args.model_folder,
        args.spec,
        _build_forest_settings(args),
        args.split_by,
        _build_csv_format(args),
        args.infer_columns,
    )
    _show_tables(store, _TRAINING_REPORTS)


def _train_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save the classifier from a Parquet table, using all its columns."""
    readings_df = normalize_readings(
        spark.read.parquet(args.readings), args.spec, args.time_format
    )
    spec = args.spec.adapted_to(readings_df.schema)
    store = training.train_model(
        readings_df,
        args.model_folder,
        spec,
        _build_forest_settings(args),
        args.split_by,
    )
    _show_tables(store, _TRAINING_REPORTS)


def _import_forest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a forest that was fitted elsewhere, given as a table of nodes, the serving model."""
    forest = NodeForest(spark.read.parquet(args.nodes), args.spec)
    save_model(Store(spark, args.model_folder), forest)


def _export_forest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the serving classifier as a table of nodes."""
    export_forest(spark, args.model_folder, args.output_folder)


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on corrected labels, and serve the result if it beats the serving model."""
    input_dfs = spark.read.parquet(args.readings), spark.read.parquet(
        args.label_reports
    )
    _show_tables(
        promotion.retrain_and_promote(
            *input_dfs, args.model_folder, _build_forest_settings(args)
        ),
        ["comparison"],
    )


def _show_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Say which model serves; fail if it is missing or unreadable."""
    serving = ServingModel(spark, args.model_folder)
    print(f"version {serving.version} ({serving.model.kind}) is ready to score")


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a Parquet table of JSON requests, or JSON-lines files, with the serving model."""
    folders = args.model_folder, args.request_folder, args.output_folder
    scoring.score_request_folder(spark, *folders, args.keep_values)


def _score_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge CSV exports into the history and score every delivered reading."""
    folders = (
        args.csv_folder,
        args.history_folder,
        args.model_folder,
        args.output_folder,
    )
    score_csv_folder(spark, *folders, _build_csv_format(args))


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer JSON requests as they arrive, exactly once."""
    folders = (
        args.model_folder,
        args.request_folder,
        args.output_folder,
        args.checkpoint_folder,
    )
    serve(
        spark, *folders, args.every, args.max_bytes_per_batch, args.json_lines
    ).awaitTermination()


def _retrain_and_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain as readings arrive, and answer arriving requests with the newest model."""
    folders = (
        args.reading_folder,
        args.request_folder,
        args.model_folder,
        args.output_folder,
    )
    service = retrain_and_serve(
        spark, *folders, args.every, _build_forest_settings(args)
    )
    try:
        while not all([stream.awaitTermination(1) for stream in service]):
            pass
    finally:
        service.stop()


def _serve_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score readings as they arrive, on each machine's real history."""
    model = load_model(spark, args.model_folder)
    history.start_history_scoring(
        model, *_build_source_and_sink(spark, args)
    ).awaitTermination()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a whole table of readings on their real history."""
    model = load_model(spark, args.model_folder)
    scoring.backfill_scores(
        model, spark.read.parquet(args.readings), args.output_folder
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV files that are not loaded yet into a typed table."""
    ingest.ingest_csv_folder(
        spark, args.csv_folder, args.output_folder, args.spec, _build_csv_format(args)
    )


def _build_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the training table, or add one delivery of readings to it."""
    readings_df = spark.read.parquet(args.readings)
    if args.delivery:
        store = Store(spark, args.output_folder)
        feature_refresh.refresh_features(store, args.delivery, readings_df, args.spec)
    else:
        feature_table.write_features(readings_df, args.output_folder, args.spec)


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date as readings arrive."""
    _STREAMING_JOBS[args.job](
        *_build_source_and_sink(spark, args), args.spec
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result_df = get_query_catalog()[args.name](spark, args.data_folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of each table that a job has published."""
    store = Store(spark, args.output_folder)
    _show_tables(store, store.tables)


def _build_source_and_sink(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Sink]:
    stream_df = read_stream(
        spark, args.reading_folder, "sensor_readings", args.max_bytes_per_batch
    )
    return stream_df, Sink(args.output_folder, args.checkpoint_folder, args.every)


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    hyperparams = args.trees, args.max_depth, args.min_leaf_rows
    return ForestSettings(*hyperparams, max_fit_rows=args.max_fit_rows or None)


def _build_csv_format(args: argparse.Namespace) -> CsvFormat:
    return CsvFormat(
        args.time_format, (*MISSING_MARKERS, *args.missing), args.max_columns
    )


def _show_tables(store: Store, tables: Sequence[str]) -> None:
    for table in tables:
        print(table)
        store.read(table).show(truncate=40)


def _read_spec(path: str) -> FeatureSpec:
    return FeatureSpec.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    spec_opts, forest_opts, split_opts, time_opts, csv_opts, stream_opts = (
        parent_parsers
    )
    spec_opts.add_argument(
        "--spec", type=_read_spec, default=DEFAULT_SPEC, help="feature settings as JSON"
    )
    forest_opts.add_argument("--trees", type=int, default=DEFAULT_FOREST_SETTINGS.trees)
    forest_opts.add_argument(
        "--max-depth", type=int, default=DEFAULT_FOREST_SETTINGS.max_depth
    )
    forest_opts.add_argument(
        "--min-leaf-rows", type=int, default=DEFAULT_FOREST_SETTINGS.min_leaf_rows
    )
    forest_opts.add_argument(
        "--max-fit-rows",
        type=int,
        default=DEFAULT_FOREST_SETTINGS.max_fit_rows,
        help="0 for no bound",
    )
    split_opts.add_argument("--split-by", choices=SPLIT_METHODS, default="time")
    time_opts.add_argument(
        "--time-format", help="a Spark datetime pattern, if times are not ISO"
    )
    csv_opts.add_argument(
        "--missing", action="append", default=[], help="a further text for no value"
    )
    csv_opts.add_argument("--max-columns", type=int, default=CsvFormat().max_columns)
    stream_opts.add_argument(
        "--checkpoint-folder", help="by default inside the output folder"
    )
    stream_opts.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )
    stream_opts.add_argument(
        "--max-bytes-per-batch", type=int, help="to take a backlog in steps"
    )

    parser = argparse.ArgumentParser(prog="millwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, path_args: str, *parents
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path in path_args.split():
            subparser.add_argument(path)
        return subparser

    demo_parser = add_command("demo-data", _generate_demo_data, "folder")
    demo_parser.add_argument("--rows", type=int, default=5_000)
    demo_parser.add_argument("--machines", type=int, default=5)
    train_parser = add_command(
        "train",
        _train,
        "csv_folder model_folder",
        spec_opts,
        forest_opts,
        split_opts,
        time_opts,
        csv_opts,
    )
    train_parser.add_argument(
        "--infer-columns", action="store_true", help="use every column found"
    )
    add_command(
        "train-table",
        _train_table,
        "readings model_folder",
        spec_opts,
        forest_opts,
        split_opts,
        time_opts,
    )
    add_command("import-forest", _import_forest, "nodes model_folder", spec_opts)
    add_command("promote", _promote, "readings label_reports model_folder", forest_opts)
    add_command("status", _show_status, "model_folder")
    add_command("export-forest", _export_forest, "model_folder output_folder")
    score_parser = add_command(
        "score", _score, "model_folder request_folder output_folder"
    )
    score_parser.add_argument(
        "--keep-values", action="store_true", help="store the parsed values too"
    )
    add_command(
        "score-csv",
        _score_csv,
        "csv_folder history_folder model_folder output_folder",
        time_opts,
        csv_opts,
    )
    serve_parser = add_command(
        "serve", _serve, "model_folder request_folder output_folder", stream_opts
    )
    serve_parser.add_argument(
        "--json-lines", action="store_true", help="requests land as JSON lines"
    )
    folders = "reading_folder request_folder model_folder output_folder"
    retrain_parser = add_command(
        "retrain-and-serve", _retrain_and_serve, folders, forest_opts
    )
    retrain_parser.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )
    add_command(
        "serve-readings",
        _serve_readings,
        "model_folder reading_folder output_folder",
        stream_opts,
    )
    add_command("backfill", _backfill, "model_folder readings output_folder")
    add_command(
        "ingest", _ingest, "csv_folder output_folder", spec_opts, time_opts, csv_opts
    )
    features_parser = add_command(
        "features", _build_features, "readings output_folder", spec_opts
    )
    features_parser.add_argument(
        "--delivery", help="the name of the delivery that the readings are"
    )
    follow_parser = add_command(
        "follow",
        _run_streaming_job,
        "reading_folder output_folder",
        spec_opts,
        stream_opts,
    )
    follow_parser.add_argument("--job", choices=_STREAMING_JOBS, required=True)
    add_command("tables", _tables, "output_folder")
    query_parser = add_command("query", _run_query, "data_folder")
    query_parser.add_argument(
        "name",
        choices=get_query_catalog(),
        metavar="name",
        help=", ".join(get_query_catalog()),
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in a Spark session configured by the environment."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.builder.appName("millwright").getOrCreate(), args)
