"""A directory-based model registry that tracks all saved models and the serving version.

Each store version holds one model, its reports and a pointer to the serving version.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from millwright.models.forest import ForestClassifier
from millwright.models.life import LifeRegressor
from millwright.models.node_forest import NodeForest
from millwright.sources.store import Draft, Store

Classifier = ForestClassifier | NodeForest
Model = Classifier | LifeRegressor

_MODEL_CLASSES = {
    model_cls.kind: model_cls
    for model_cls in (ForestClassifier, LifeRegressor, NodeForest)
}

_log = logging.getLogger(__name__)


class ModelUnavailableError(RuntimeError):
    """Raised when no usable model is available for scoring."""


@contextmanager
def new_model_version(
    store: Store, model: Model, serve: bool = True
) -> Iterator[Draft]:
    """Save a model and yield the draft for adding reports. Serving is unchanged until exit."""
    with store.update(fresh=True) as draft:
        model.save(draft)
        draft.notes["serving"] = draft.version if serve else store.notes["serving"]
        yield draft


def save_model(store: Store, model: Model, **metadata) -> None:
    """Save a model with optional JSON ``metadata`` and promote it to serving."""
    with new_model_version(store, model) as draft:
        draft.notes.update(metadata)


def read_model(store: Store) -> Model:
    """Load the model held in the given store version."""
    return _MODEL_CLASSES[store.notes["model"]["kind"]].load(store)


def load_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> Model:
    """Load a model version from ``model_dir``, defaulting to the serving version."""
    try:
        version = version or Store(spark, model_dir).notes.get("serving")
        if version is not None:
            return read_model(Store(spark, model_dir, version))
    except Exception as error:
        raise ModelUnavailableError(
            f"the model in {model_dir} cannot be read"
        ) from error
    raise ModelUnavailableError(f"no model is saved in {model_dir}")


class ServingModel:
    """Tracks a registry's serving ``model`` and ``version`` for a long-running scoring job."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._store = Store(spark, model_dir)
        self.version: int = self._store.notes.get("serving")
        self.model = load_model(spark, model_dir, self.version)

    def refresh(self) -> None:
        """Switch to a newly promoted version. If it cannot be read, the old one keeps serving."""
        store = self._store
        store.refresh()
        if (new_version := store.notes["serving"]) == self.version:
            return
        try:
            self.model, self.version = (
                load_model(store.spark, store.folder, new_version),
                new_version,
            )
        except ModelUnavailableError:
            _log.exception(
                "version %s is unusable, so %s keeps serving", new_version, self.version
            )
