"""Train models that forecast future failures from healthy readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.models.forest import (
    DEFAULT_FOREST_SETTINGS,
    PROBABILITY_COLUMN,
    ForestClassifier,
    ForestSettings,
)
from millwright.models.life import LifeRegressor
from millwright.models.registry import new_model_version
from millwright.operators.features import build_labelled_features
from millwright.operators.impute import impute
from millwright.operators.reliability import (
    HORIZON,
    LOOKAHEAD_COLUMNS,
    derive_failure_horizon,
    truncate_lookahead,
    with_lookahead,
)
from millwright.operators.split import assign_holdout, split_train_test
from millwright.sources.scratch import materialize, scratch_scope
from millwright.sources.store import Store
from millwright.spec import DEFAULT_SPEC, FeatureSpec


def build_forecast_examples(
    readings: DataFrame, spec: FeatureSpec, horizon: int = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Return train and test features for healthy readings, with their failure horizon targets.

    The lookahead of training rows ends before the first test timestamp to prevent label leakage.
    The next failure is computed in the same shuffle as imputation, so the wide feature rows are
    written once and never shuffled.
    """
    imputed = with_lookahead(impute(readings, spec, spec.look_back), spec)
    features = materialize(build_labelled_features(imputed, spec, *LOOKAHEAD_COLUMNS))
    _, test = split_train_test(assign_holdout(features, spec))
    train = truncate_lookahead(
        features, spec, F.col(spec.time) < test.agg(F.min(spec.time)).scalar()
    )
    return derive_failure_horizon(train, spec, horizon), derive_failure_horizon(
        test, spec, horizon
    )


@scratch_scope()
def train_forecaster(
    readings: DataFrame,
    model_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    horizon: int = HORIZON,
) -> Store:
    """Train a classifier that predicts failure within ``horizon`` readings.

    The model is saved together with its test ``predictions``.
    """
    train, test = build_forecast_examples(readings, spec, horizon)
    model = ForestClassifier.fit(
        train.dropna(subset="fails_soon"), spec, settings, "fails_soon"
    )
    passthrough_columns = [*spec.ids, spec.key, spec.time, "fails_soon"]
    predictions = model.score(test, passthrough_columns).selectExpr(
        *passthrough_columns,
        f"{PROBABILITY_COLUMN} AS probability_soon",
        "prediction AS warning",
    )
    store = Store(readings.sparkSession, model_folder)
    with new_model_version(store, model) as draft:
        draft.replace("predictions", predictions)
        draft.notes["horizon"] = horizon
    return store


@scratch_scope()
def train_life_estimator(
    readings: DataFrame, model_folder: str, spec: FeatureSpec = DEFAULT_SPEC
) -> Store:
    """Train a regressor that predicts remaining useful life, measured in readings until failure.

    The model is saved together with its test ``predictions``.
    """
    target = "readings_to_failure"
    train, test = build_forecast_examples(readings, spec)
    model = LifeRegressor.fit(train.dropna(subset=target), spec, target)
    store = Store(readings.sparkSession, model_folder)
    with new_model_version(store, model) as draft:
        draft.replace(
            "predictions", model.score(test, [*spec.ids, spec.key, spec.time, target])
        )
    return store
