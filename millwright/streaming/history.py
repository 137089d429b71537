"""Compute the training features for streaming readings from each machine's recent history.

The state is a table of each machine's last few readings. Each micro-batch applies the same windows
as training to the new rows and their machines' state, which prevents training-serving skew. It also
distributes a high-volume machine across tasks, whereas per-key streaming state would assign it to
one. Rows delivered out of arrival order are quarantined in ``out_of_order``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.clock import calendar_fields
from millwright.functions.values import all_finite, all_not_null
from millwright.models.registry import Classifier
from millwright.operators import scans
from millwright.operators.features import drop_incomplete
from millwright.operators.rolling import add_history_features
from millwright.operators.series import Series, last_rows
from millwright.sources.store import Draft
from millwright.spec import ARRIVAL_COLUMN, DEFAULT_SPEC, FeatureSpec
from millwright.streaming.order import enforce_arrival_order
from millwright.streaming.sink import Sink
from millwright.streaming.state import MachineState


def start_history_features(
    readings: DataFrame, sink: Sink, spec: FeatureSpec = DEFAULT_SPEC
) -> StreamingQuery:
    """Append the rolling statistics and lags of each complete reading to ``features``.

    A reading is ``late`` if its event time precedes that of an earlier arrival from the same
    machine. Late readings have null features and are excluded from the history.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        columns = [*spec.ids, spec.key, spec.time, "late", *spec.history_features]
        draft.append("features", _update_history(batch_df, draft, spec).select(columns))

    return sink.start(_filter_complete_readings(readings, spec), process_batch)


def start_history_scoring(
    model: Classifier, readings: DataFrame, sink: Sink
) -> StreamingQuery:
    """Score each on-time reading that has a full history and append it to ``predictions``."""
    spec = model.spec

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        features = drop_incomplete(_update_history(batch_df, draft, spec), spec)
        model_input = features.withColumns(calendar_fields(spec.time))
        draft.append(
            "predictions", model.score(model_input, [*spec.ids, spec.key, spec.time])
        )

    return sink.start(_filter_complete_readings(readings, spec), process_batch)


def _filter_complete_readings(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep only readings that need no imputation, since imputing would require future readings."""
    valid_df = spec.adopt(readings).where(
        all_not_null(spec.key, spec.time) & all_finite(spec.measured)
    )
    return valid_df.select(
        *spec.row_keys, ARRIVAL_COLUMN, *spec.measured, *spec.texts, *spec.flags
    )


def _update_history(batch_df: DataFrame, draft: Draft, spec: FeatureSpec) -> DataFrame:
    """Update the ``history`` table and return the batch with ``late`` and history features added."""
    history = MachineState(draft, "history", spec.key)
    df = enforce_arrival_order(batch_df, draft, ARRIVAL_COLUMN).withColumn(
        "_new", F.lit(True)
    )
    if history.table in draft:
        df = df.unionByName(history.of_machines_in(df).withColumn("_new", F.lit(False)))
    series = (
        Series.of(df, [spec.key], ["_new", ARRIVAL_COLUMN, *spec.ids])
        .scan({"_newest": scans.running_max(spec.time)})
        .with_columns({"late": F.col(spec.time) < F.col("_newest")})
        .materialized()
    )
    on_time = series.where(~F.col("late"))
    recent_df = last_rows(on_time.rows, series.keys, series.order, spec.look_back)
    history.put(recent_df.select(batch_df.columns))
    late_df = series.rows.where("late")
    return (
        add_history_features(on_time, spec)
        .unionByName(late_df, allowMissingColumns=True)
        .where("_new")
    )
