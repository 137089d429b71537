"""Strict parsers for numbers, timestamps and CSV fields in raw text.

Spark's casts also accept values such as ``1.5d``, ``Infinity`` and a bare year, which indicate
corruption in sensor data. Each parser validates the format first and returns null if it is invalid.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values in a CSV field.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
# Additional missing-value markers written by spreadsheets, DataFrame libraries and C runtimes.
EXTRA_MISSING_MARKERS = (
    *("n/a", "#N/A", "#NA", "#N/A N/A", "<NA>", "-NaN", "-nan"),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)
_CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


def number_from_text(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, rejecting decimal points and exponents."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def flag_from_text(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def time_from_text(text: Column, time_format: str | None = None) -> Column:
    """Parse an ISO timestamp as ``TIMESTAMP_NTZ``, ignoring any time zone offset.

    ``time_format`` is a Spark datetime pattern for sources that use a different format.
    """
    if time_format:
        options = {"timestampNTZFormat": time_format}
        json_text = F.to_json(F.struct(text.alias("time")))
        return F.from_json(json_text, "time TIMESTAMP_NTZ", options)["time"]
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if quotes are unbalanced."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        quote_count % 2 == 0, fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    length = F.length(field)
    unquoted = F.replace(F.substring(field, 2, length - 2), F.lit('""'), F.lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    return F.when(is_quoted, unquoted).otherwise(field)


def nullify_missing_markers(
    text: Column, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*markers), text)
