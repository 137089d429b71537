"""Fully rebuild and read the stored training table."""

from pyspark.sql import DataFrame

from millwright.operators.features import training_features
from millwright.operators.skew import join_lookup
from millwright.sources.scratch import scratch_scope
from millwright.sources.store import Store
from millwright.spec import DEFAULT_SPEC, FeatureSpec


@scratch_scope()
def write_features(
    readings: DataFrame, output_folder: str, spec: FeatureSpec = DEFAULT_SPEC
) -> Store:
    """Build the ``features`` table from all readings, overwriting any existing one."""
    store = Store(readings.sparkSession, output_folder)
    with store.update(fresh=True) as draft:
        draft.replace("features", spec.restore(training_features(readings, spec)))
        draft.notes["spec"] = spec.to_dict()
    return store


def read_features(store: Store) -> DataFrame:
    """Read the current features written by ``write_features`` or ``refresh_features``."""
    features = store.read("features")
    if "replaced" in store:
        features = drop_superseded_rows(features, store.read("replaced"))
    return features.drop("period", "part", "_version")


def drop_superseded_rows(features: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Drop feature rows whose cell (machine and period) was recomputed in a later version."""
    min_versions = tombstones.drop("_rows")
    joined = join_lookup(
        features, min_versions, min_versions.drop("_valid_from").columns, "left"
    )
    return joined.where("_version >= coalesce(_valid_from, 0)").select(features.columns)
