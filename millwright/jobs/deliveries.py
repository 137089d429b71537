"""Score new CSV exports using historical readings as context."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.clock import calendar_fields
from millwright.functions.values import all_not_null
from millwright.jobs.ingest import load_history
from millwright.models.forest import PREDICTION_COLUMNS
from millwright.models.registry import Classifier, load_model
from millwright.operators.impute import impute
from millwright.operators.rolling import add_history_features
from millwright.sources.csv import LINE_KEYS, CsvFormat, read_csv_lines
from millwright.sources.scratch import scratch_scope
from millwright.sources.store import Store


@scratch_scope()
def score_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    history_folder: str,
    model_folder: str,
    output_folder: str,
    csv_format: CsvFormat = CsvFormat(),
) -> Store:
    """Load the model, CSV exports and Parquet history, then run ``score_deliveries``.

    If the model cannot be loaded, no data is read or written.
    """
    model = load_model(spark, model_folder)
    lines = read_csv_lines(spark, csv_folder)
    history = spark.read.parquet(history_folder)
    return score_deliveries(model, lines, history, output_folder, csv_format)


@scratch_scope()
def score_deliveries(
    model: Classifier,
    lines: DataFrame,
    history: DataFrame,
    output_folder: str,
    csv_format: CsvFormat = CsvFormat(),
) -> Store:
    """Upsert CSV lines into the history and score every reading ever inserted or updated from CSV.

    Publishes the merged ``readings``, ``quarantine`` and ``predictions``. Readings with incomplete
    features, such as a machine's first few, get null predictions. A late-arriving line can change
    the features of any other reading, so all predictions are recomputed. The job is therefore
    idempotent and independent of file order and batching.
    """
    spec = replace(model.spec, ids=LINE_KEYS)
    store = load_history(history, output_folder, model.spec, lines, csv_format)

    keys = [spec.key, spec.time, *LINE_KEYS]
    is_complete = all_not_null(*spec.history_features)
    # Drop the unused label so that imputation and its mean aggregate can reuse the same shuffle.
    imputed = impute(store.read("readings").drop(spec.label), spec, spec.look_back)
    csv_readings = add_history_features(imputed, spec).where(all_not_null("file_id"))
    features = csv_readings.withColumns(
        calendar_fields(spec.time) | {"_complete": is_complete}
    )
    # Nulling the scores of the few incomplete rows avoids a second pass over the features.
    scored = model.score(features, [*keys, "_complete"])
    prediction_exprs = (
        F.when(F.col("_complete"), F.col(name)).alias(name)
        for name in PREDICTION_COLUMNS
    )
    with store.update() as draft:
        draft.replace("predictions", scored.select(*keys, *prediction_exprs))
    return store
