"""Retrain on incoming readings without interrupting the scoring stream.

The trainer and the scorer are separate streams that share only the model folder. The trainer
publishes each model as one atomic version, and ``serve`` switches to it between micro-batches.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.values import is_labelled
from millwright.models.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestClassifier,
    ForestSettings,
)
from millwright.models.preprocessing import count_by_class
from millwright.models.registry import save_model
from millwright.operators.features import training_features
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, Store
from millwright.sources.tables import read_stream
from millwright.spec import DEFAULT_SPEC, FeatureSpec
from millwright.streaming.requests import serve
from millwright.streaming.sink import Sink


class RetrainingService(NamedTuple):
    """The training and scoring queries started by ``retrain_and_serve``."""

    trainer: StreamingQuery
    scorer: StreamingQuery

    def stop(self) -> None:
        """Stop both queries. Restarting the service resumes from their checkpoints."""
        for query in self:
            query.stop()


def start_retraining(
    readings: DataFrame,
    model_folder: str,
    sink: Sink,
    spec: FeatureSpec = DEFAULT_SPEC,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    growth_threshold: float = 0.05,
) -> StreamingQuery:
    """Accumulate incoming readings and publish a new model when the labelled data grows enough.

    Retraining runs when the labelled row count exceeds the serving model's by more than the
    fraction ``growth_threshold``. Each model records its ``labelled_readings``, so a micro-batch
    replayed after a restart does not train twice. No model is published until both classes have
    been seen.
    """
    model_store = Store(readings.sparkSession, model_folder)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append("readings", batch_df)
        labelled_count = (
            draft.notes.get("labelled", 0)
            + batch_df.where(is_labelled(spec.label)).count()
        )
        draft.notes["labelled"] = labelled_count
        model_store.refresh()
        if labelled_count <= model_store.notes.get("labelled_readings", 0) * (
            1 + growth_threshold
        ):
            return
        features = materialize(training_features(draft.read("readings"), spec))
        if len(count_by_class(features, spec.label)) == 2:
            model = ForestClassifier.fit(features, spec, settings)
            save_model(model_store, model, labelled_readings=labelled_count)

    return sink.start(readings, process_batch)


def retrain_and_serve(
    spark: SparkSession,
    reading_folder: str,
    request_folder: str,
    model_folder: str,
    output_folder: str,
    every: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> RetrainingService:
    """Start a retraining stream on ``reading_folder`` and a scoring stream on ``request_folder``.

    The trainer's store is ``<output_folder>/trainer`` and the scorer's ``<output_folder>/scorer``.
    This call blocks, and no requests are scored, until a model exists. Without ``every``, both
    streams stop once they have caught up, and an error is raised if no model was fitted by then.
    """
    readings = read_stream(spark, reading_folder, "sensor_readings")
    sink = Sink(f"{output_folder}/trainer", every=every)
    trainer = start_retraining(readings, model_folder, sink, settings=settings)
    try:
        while not Store(spark, model_folder).version and not trainer.awaitTermination(
            0.2
        ):
            pass
        scorer = serve(
            spark, model_folder, request_folder, f"{output_folder}/scorer", every=every
        )
    except BaseException:
        trainer.stop()
        raise
    return RetrainingService(trainer, scorer)
