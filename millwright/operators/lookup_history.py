"""Point-in-time history features for scoring requests, computed from stored readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import all_finite, all_not_null
from millwright.operators.rolling import add_history_features, frame_size_name
from millwright.operators.series import Series
from millwright.sources.requests import REQUEST_ID
from millwright.sources.scratch import materialize
from millwright.spec import FeatureSpec


def with_stored_history(
    requests: DataFrame, readings: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute rolling and lag features, treating each valid request as its machine's next reading.

    History is the machine's latest complete readings strictly before the request, with no age
    limit; ``history_rows`` counts those in the window frame. This as-of join uses a window over the
    union of requests and readings, which avoids joining a request to all its machine's readings.
    """
    requests_df = materialize(
        requests.select(REQUEST_ID, spec.time, spec.key, *spec.signals)
    )
    history_df = readings.where(
        all_not_null(spec.key, spec.time) & all_finite(spec.signals)
    )
    combined_df = requests_df.unionByName(
        history_df.select(*spec.row_keys, *spec.signals), True
    )
    # Nulls sort last, so requests precede readings with the same timestamp.
    series = Series.of(combined_df, [spec.key], [spec.time, REQUEST_ID, *spec.ids])
    features_df = add_history_features(series, spec, only=F.isnull(REQUEST_ID)).where(
        all_not_null(REQUEST_ID)
    )
    return features_df.selectExpr(
        REQUEST_ID,
        spec.time,
        spec.key,
        f"int({frame_size_name(spec.signals[0])}) - 1 AS history_rows",
        *spec.signals,
        *spec.history_features,
    )
