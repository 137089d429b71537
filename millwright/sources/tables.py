"""Batch and streaming readers for the fleet's Parquet tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from millwright.functions.text import time_from_text
from millwright.sources.files import HadoopFileSystem
from millwright.sources.scratch import materialize
from millwright.spec import FeatureSpec

# Streaming sources cannot infer a schema, so tables that are read as streams need an explicit one.
STREAM_SCHEMAS = {
    "sensor_readings": """
        reading_id BIGINT, ts TIMESTAMP_NTZ, machine_id STRING,
        sensor_1 DOUBLE, sensor_2 DOUBLE, sensor_3 DOUBLE,
        pressure_setting DOUBLE, temperature_setting DOUBLE,
        failure_event_occurred INT, received_at TIMESTAMP_NTZ""",
    "scoring_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "label_reports": """
        report_id BIGINT, reading_id BIGINT,
        failure_event_occurred INT, reported_at TIMESTAMP_NTZ""",
    "score_log": """
        score_id BIGINT, case_id BIGINT, model_version STRING, machine_id STRING,
        ts TIMESTAMP_NTZ, score DOUBLE, failure_event_occurred INT, logged_at TIMESTAMP_NTZ""",
}


def table_path(data_folder: str, table: str) -> str:
    """Return a table's path in a data folder. The path may be a single file or a directory."""
    return f"{data_folder}/{table}.parquet"


def read_table(spark: SparkSession, data_folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_folder, table))


def normalize_readings(
    df: DataFrame, spec: FeatureSpec, time_format: str | None = None
) -> DataFrame:
    """Normalize a plant's source table to the schema that the jobs expect.

    The time column may be named ``spec.time`` or ``spec.time_field``. Strings are parsed, and
    unparseable values fail the job; zoned timestamps are converted to the session's local time.
    Missing id columns are generated.
    """
    if spec.time not in df.columns:
        df = df.withColumnRenamed(spec.time_field, spec.time)
    timestamp = F.col(spec.time)
    if dict(df.dtypes)[spec.time] == "string":
        parse_error = F.when(
            timestamp.isNotNull(),
            F.raise_error(F.concat(F.lit("not a time: "), timestamp)),
        )
        timestamp = F.coalesce(time_from_text(timestamp, time_format), parse_error)
    df = df.withColumn(spec.time, timestamp.cast("timestamp_ntz"))
    missing_ids = [name for name in spec.ids if name not in df.columns]
    if not missing_ids:
        return df
    # Generated ids depend on the partitioning, so materialize them to keep them stable.
    return materialize(
        df.withColumns(dict.fromkeys(missing_ids, F.monotonically_increasing_id()))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive parsing uses every core.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_stream(
    spark: SparkSession, source: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``source``, using the schema of ``table``.

    Files are processed in the order they land. Set ``max_bytes_per_batch`` only if that matches
    the arrival order of their rows; without it a backlog is processed as one micro-batch.
    """
    if HadoopFileSystem(spark, source).is_file(source):
        # The file source requires a directory or a glob, so match a single file with a glob.
        folder, name = posixpath.split(source)
        source = f"{folder}/{{{name}}}"
    return (
        create_stream_reader(spark, max_bytes_per_batch)
        .schema(STREAM_SCHEMAS[table])
        .parquet(source)
    )


def create_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader with an optional limit on the bytes per micro-batch."""
    options = {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    return spark.readStream.options(**options)
