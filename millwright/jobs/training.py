"""Train, evaluate and save a failure classifier from raw readings."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from millwright.jobs.concurrency import run_concurrently
from millwright.models.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestClassifier,
    ForestSettings,
)
from millwright.models.registry import new_model_version, read_model
from millwright.operators.features import training_features
from millwright.operators.impute import profile_nulls
from millwright.operators.metrics import as_scored, classification_report, evaluate
from millwright.operators.split import (
    TRAIN_SHARE,
    assign_holdout,
    summarize_split,
    split_train_test,
)
from millwright.sources.csv import (
    LINE_KEYS,
    CsvFormat,
    select_accepted_lines,
    infer_spec,
    parse_lines,
    read_csv_lines,
    select_rejected_lines,
)
from millwright.sources.scratch import materialize, scratch_scope
from millwright.sources.store import Store
from millwright.spec import DEFAULT_SPEC, FeatureSpec


def build_split_features(
    readings: DataFrame, spec: FeatureSpec, split_by: str = "time"
) -> DataFrame:
    """Materialize the training features and assign 20% of the rows to the holdout set."""
    return assign_holdout(
        materialize(training_features(readings, spec)), spec, split_by
    )


@scratch_scope()
def train_model(
    readings: DataFrame,
    model_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    split_by: str = "time",
    also_write: Mapping[str, DataFrame] | None = None,
) -> Store:
    """Impute missing values, build features, hold out 20%, then fit, save and evaluate the model.

    The test rows are scored with the model reloaded from its saved files. It replaces the serving
    model only after all writes succeed, so an interrupted or failed run changes nothing.

    The model is published with the tables ``predictions`` (the test rows), ``metrics``,
    ``classification_report``, ``splits``, ``missing_values`` and those in ``also_write``, plus
    metadata on the column ``roles``.
    """
    split_features = build_split_features(readings, spec, split_by)
    train, test = split_train_test(split_features)
    model = ForestClassifier.fit(train, spec, settings)

    rows_read = readings.count()
    rows_kept = split_features.count()
    train_rows = int(TRAIN_SHARE * rows_kept)
    row_counts = {
        "rows_read": rows_read,
        "rows_dropped": rows_read - rows_kept,
        "train_rows": train_rows,
        "test_rows": rows_kept - train_rows,
    }
    store = Store(readings.sparkSession, model_folder)
    with new_model_version(store, model) as draft:

        def write_metrics(scored: DataFrame) -> None:
            count_exprs = (f"{count}L AS {name}" for name, count in row_counts.items())
            draft.replace("metrics", evaluate(scored).selectExpr(*count_exprs, "*"))

        def write_report(scored: DataFrame) -> None:
            draft.replace("classification_report", classification_report(scored))

        def evaluate_saved_model() -> None:
            passthrough_columns = [*spec.ids, spec.key, spec.time, spec.label]
            draft.replace(
                "predictions", read_model(draft).score(test, passthrough_columns)
            )
            scored = as_scored(draft.read("predictions"), spec.label)
            run_concurrently(
                store.spark, lambda write: write(scored), [write_metrics, write_report]
            )

        reports = {
            "splits": summarize_split(split_features, spec),
            "missing_values": profile_nulls(readings, spec),
            **(also_write or {}),
        }
        write_tasks = (
            partial(draft.replace, name, report) for name, report in reports.items()
        )
        run_concurrently(store.spark, call, [evaluate_saved_model, *write_tasks])
        roles = {
            "numeric": spec.numeric_features,
            "categorical": spec.categorical_features,
            "passed_through": spec.flags,
        }
        draft.notes["roles"] = {
            role: [*map(spec.field_name, roles[role])] for role in roles
        }
    return store


@scratch_scope()
def train_from_csv_lines(
    lines: DataFrame,
    model_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    split_by: str = "time",
    csv_format: CsvFormat = CsvFormat(),
) -> Store:
    """Run ``train_model`` on the accepted lines and write the rejected ones to ``quarantine``."""
    spec = replace(spec, ids=LINE_KEYS)
    parsed = materialize(parse_lines(lines, spec, csv_format))
    quarantine = {"quarantine": select_rejected_lines(parsed)}
    return train_model(
        select_accepted_lines(parsed),
        model_folder,
        spec,
        settings,
        split_by,
        quarantine,
    )


@scratch_scope()
def train_from_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    model_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    split_by: str = "time",
    csv_format: CsvFormat = CsvFormat(),
    infer_columns: bool = False,
) -> Store:
    """Run the full training job on a folder of CSV exports or on a single file.

    With ``infer_columns``, every column of the files becomes a feature according to its type.
    """
    lines = read_csv_lines(spark, csv_folder)
    if infer_columns:
        spec = infer_spec(lines, replace(spec, ids=LINE_KEYS), csv_format)
    return train_from_csv_lines(
        lines, model_folder, spec, settings, split_by, csv_format
    )
