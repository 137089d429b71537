"""Synthetic feature data for tests, with noisy labels that require deep trees."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.features import build_point_features
from millwright.spec import DEFAULT_SPEC, FeatureSpec


def noisy_features(spark: SparkSession) -> tuple[DataFrame, FeatureSpec]:
    """Return a DataFrame of numeric, categorical and boolean features, and its feature spec."""
    readings = spark.range(0, 1_200, 1, 2).selectExpr(
        "id AS reading_id",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "string(id % 20) AS machine_id",
        "double(pmod(hash(id, 1), 1000)) AS sensor_1",
        "string(nullif(id % 4, 0)) AS shift_name",
        "id % 7 < 3 AS manual_mode",
        f"int(id % 20 = 3 OR id % 28 = 1 OR pmod(hash(id), 9) = 0) AS {DEFAULT_SPEC.label}",
    )
    spec = FeatureSpec(signals=("sensor_1",)).adapted_to(readings.schema)
    return build_point_features(readings, spec, "reading_id", spec.label), spec
