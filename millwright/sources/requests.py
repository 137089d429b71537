"""JSON scoring requests: one reading per ``payload``, parsed and validated in the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.clock import SECOND, from_epoch_micros
from millwright.functions.codegen import with_many_columns
from millwright.functions.text import number_from_text, time_from_text
from millwright.sources.lines import list_files, read_lines
from millwright.sources.tables import spread
from millwright.spec import ARRIVAL_COLUMN, FeatureSpec

REQUEST_ID = "request_id"
INVALID_PAYLOAD_ERROR = "payload"
JSON_FILE_PATTERN = "*.{json,jsonl,ndjson}{,.gz}"

# Epoch values above _MAX_EPOCH_SECONDS are treated as milliseconds. The exclusive upper bound is
# the start of the year 10000.
_MAX_EPOCH_SECONDS = 20_000_000_000
_EPOCH_MILLIS_UPPER_BOUND = 253_402_300_800_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from JSON Lines files under ``path``, or from Parquet if there are none."""
    if list_files(spark, path, JSON_FILE_PATTERN).isEmpty():
        return spread(spark.read.parquet(path))
    return spread(lines_to_requests(read_lines(spark, path, JSON_FILE_PATTERN)))


def lines_to_requests(lines_df: DataFrame) -> DataFrame:
    """Convert non-blank lines to requests, using a hash of ``file`` and ``line_no`` as the ID."""
    return lines_df.where(F.col("line_text").rlike(r"\S")).select(
        F.xxhash64("file", "line_no").alias(REQUEST_ID),
        "file",
        "line_no",
        F.col("line_text").alias("payload"),
    )


def get_request_keys(requests_df: DataFrame) -> list[str]:
    """Return the key columns: the request ID, plus ``file`` and ``line_no`` if present."""
    return [
        name for name in (REQUEST_ID, "file", "line_no") if name in requests_df.columns
    ]


def parse_requests(requests_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Parse each request into typed columns and ``errors``. Malformed payloads never fail the job.

    The timestamp, machine ID and all measurements are required, as are the spec's string and
    boolean fields. Other fields are ignored. ``errors`` is null for a valid request, ``payload``
    if the body is not a single JSON object, and otherwise lists the invalid fields. Only rejected
    requests retain their payload, and only valid requests have parsed values.
    """
    # Numbers may arrive as JSON strings, so read measurements as STRING. Read the other fields as
    # VARIANT to preserve their JSON type for validation.
    parsers = {
        spec.time: ("VARIANT", _parse_timestamp),
        spec.key: ("VARIANT", _parse_string),
        **dict.fromkeys(spec.measured, ("STRING", number_from_text)),
        **dict.fromkeys(spec.texts, ("VARIANT", _parse_string)),
        **dict.fromkeys(spec.flags, ("VARIANT", _parse_boolean)),
    }
    escaped_names = {
        column: spec.field_name(column).replace("`", "``") for column in parsers
    }
    fields_ddl = ", ".join(
        f"`{escaped_names[column]}`: {dtype}" for column, (dtype, _) in parsers.items()
    )
    body = F.col("_body")
    # explode() blocks predicate pushdown, so downstream filters do not parse the payload again.
    bodies_df = requests_df.withColumn(
        "_body", F.explode(F.array(_parse_json_object(F.col("payload"), fields_ddl)))
    )
    value_exprs = {
        f"_read_{c}": parse(body[spec.field_name(c)])
        for c, (_, parse) in parsers.items()
    }
    converted_df = with_many_columns(
        bodies_df, {"_unreadable": body.isNull(), **value_exprs}
    )
    reading_struct = F.struct(
        *(F.col(f"_read_{column}").alias(column) for column in parsers)
    )
    typed_df = converted_df.select("*", F.inline(F.array(reading_struct)))

    invalid_fields = (
        F.when(F.isnull(column), spec.field_name(column)) for column in parsers
    )
    errors = F.when(F.col("_unreadable"), INVALID_PAYLOAD_ERROR).otherwise(
        F.nullif(F.concat_ws(",", *invalid_fields), F.lit(""))
    )
    return typed_df.withColumn("errors", errors).selectExpr(
        *(column for column in requests_df.columns if column != "payload"),
        "errors",
        *(f"IF(errors IS NULL, {column}, NULL) AS {column}" for column in parsers),
        "IF(errors IS NULL, NULL, payload) AS payload",
    )


def select_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed readings from the output of ``parse_requests``."""
    return parsed_df.where("errors IS NULL").drop("errors", "payload")


def select_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the keys, payload and errors of each request that ``parse_requests`` rejected."""
    return parsed_df.where("errors IS NOT NULL").select(
        *get_request_keys(parsed_df), "payload", "errors"
    )


def readings_to_requests(readings_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Serialize readings as JSON scoring requests, using the event time as the arrival time."""
    payload_columns = [spec.key, *spec.measured, *spec.texts, *spec.flags]
    fields = [F.col(c).alias(spec.field_name(c)) for c in payload_columns]
    event_time = F.col(spec.time)
    return spec.adopt(readings_df).select(
        F.xxhash64(*spec.ids).alias(REQUEST_ID),
        event_time.alias(ARRIVAL_COLUMN),
        F.to_json(
            F.struct(event_time.cast("string").alias(spec.time_field), *fields)
        ).alias("payload"),
    )


def _parse_json_object(payload: Column, fields_ddl: str) -> Column:
    """Parse the payload into a struct, or null unless it is exactly one well-formed JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the
    payload is wrapped in a two-element array, followed by a sentinel holding its checksum. The
    payload cannot forge the sentinel, which parses as the second element only if there is no
    trailing content.
    """
    checksum = F.xxhash64(payload)
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(',{"_end":"'), checksum, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped_json, f"ARRAY<STRUCT<{fields_ddl}, _end: STRING>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_payload(parsed: Column) -> Column:
        checksum_matches = F.get(parsed, 1)["_end"] == checksum.cast("string")
        return F.when((F.array_size(parsed) == 2) & checksum_matches, F.get(parsed, 0))

    return F.when(
        payload.rlike(r"\A\s*+\{"), F.transform(F.array(elements), unwrap_payload)[0]
    )


def _get_variant_of_type(value: Column, dtype: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == dtype, F.try_variant_get(value, "$", dtype)
    )


def _parse_string(value: Column) -> Column:
    return _get_variant_of_type(value, "STRING")


def _parse_boolean(value: Column) -> Column:
    return _get_variant_of_type(value, "BOOLEAN")


def _parse_timestamp(value: Column) -> Column:
    """Parse a timestamp from an ISO string or an integer of UTC epoch seconds or milliseconds."""
    epoch = F.try_variant_get(value, "$", "BIGINT")
    micros = F.when(epoch.between(0, _MAX_EPOCH_SECONDS), epoch * SECOND).when(
        epoch.between(0, _EPOCH_MILLIS_UPPER_BOUND - 1), epoch * 1000
    )
    dtype = F.schema_of_variant(value)
    return F.when(
        dtype == "STRING", time_from_text(F.try_variant_get(value, "$", "STRING"))
    ).when(dtype == "BIGINT", from_epoch_micros(micros))
