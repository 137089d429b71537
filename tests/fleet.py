"""Synthetic fleet data of any size, for scalability tests."""

from pyspark.sql import DataFrame, SparkSession

from millwright.spec import DEFAULT_SPEC


def make_hourly_readings(
    spark: SparkSession, num_rows: int, num_machines: int = 4
) -> DataFrame:
    """Generate ``num_rows`` hourly readings across all machines, with some nulls and failures."""
    ts_expr = (
        f"TIMESTAMP_NTZ '2024-01-04' + make_dt_interval(0, int(id DIV {num_machines}))"
    )
    signal_template = (
        "IF(pmod(hash('{0}', id), 11) = 0, NULL, tan(hash(id, '{0}'))) AS {0}"
    )
    return spark.range(num_rows).selectExpr(
        "id AS reading_id",
        f"{ts_expr} AS ts",
        f"string(id % {num_machines}) AS machine_id",
        *map(signal_template.format, DEFAULT_SPEC.signals),
        f"int(pmod(hash(id), 13) = 0) AS {DEFAULT_SPEC.label}",
        f"{ts_expr} AS received_at",
    )
