"""Read and write CSV exports whose schema varies between files.

Spark's CSV reader maps columns by position and does not report line numbers for malformed records.
Exports are therefore loaded as a table of lines (``file_id``, ``line_no``, ``line_text``), and
fields are resolved by name against the header in line 1 of each file.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.codegen import with_many_columns
from millwright.functions.text import (
    MISSING_MARKERS,
    split_csv_line,
    flag_from_text,
    parse_integer,
    number_from_text,
    time_from_text,
    nullify_missing_markers,
    unquote,
)
from millwright.operators.skew import join_lookup
from millwright.sources.files import HadoopFileSystem
from millwright.sources.lines import list_files, read_lines
from millwright.sources.scratch import materialize
from millwright.spec import FeatureSpec

LINE_KEYS = ("file_id", "line_no")

_FILE_PATTERN = "*.[cC][sS][vV]{,.gz}"


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a plant's CSV exports.

    Attributes:
        time_format: Spark datetime pattern for non-ISO timestamps, such as ``MM/dd/yyyy HH:mm``.
        missing_markers: Exact strings to treat as null in any field.
        max_columns: Maximum number of distinct columns. Above this, ``infer_spec`` assumes the
            headers are corrupt and raises an error.
    """

    time_format: str | None = None
    missing_markers: tuple[str, ...] = MISSING_MARKERS
    max_columns: int = 1_000


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file`` and ``file_id`` for a CSV file, or all ``*.csv`` and ``*.csv.gz`` under a folder.

    A file named after its delivery number, such as ``1042.csv`` or ``north/0007.csv.gz``, uses that
    number as its ID. Other files get a negative hash of their relative path, so numbered deliveries
    take precedence. Duplicate IDs raise ``ValueError``. No files are opened.
    """
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no CSV input at {path}")
    files_df = list_files(spark, path, _FILE_PATTERN).withColumn("file_id", _file_id())
    files_by_id_df = files_df.groupBy("file_id").agg(
        F.min("file").alias("one"), F.max("file").alias("other")
    )
    candidate = files_by_id_df.orderBy(F.col("one") == F.col("other")).first()
    if candidate is None:
        raise FileNotFoundError(f"no CSV input at {path}")
    if candidate.one != candidate.other:
        raise ValueError(
            f"{candidate.one} and {candidate.other} are both delivery {candidate.file_id}"
        )
    return files_df


def read_csv_lines(
    spark: SparkSession, path: str, include_files: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from the files found by ``list_csv_files``, or from ``include_files`` if given."""
    if include_files is None:
        list_csv_files(spark, path)
    lines_df = read_lines(spark, path, _FILE_PATTERN, include_files)
    return lines_df.select(_file_id().alias("file_id"), "line_no", "line_text")


def write_csv(readings_df: DataFrame, folder: str, spec: FeatureSpec) -> None:
    """Export readings to a new folder, in the format that ``read_csv_lines`` expects."""
    export_df = spec.restore(readings_df.drop(*spec.ids)).withColumnRenamed(
        spec.time, spec.time_field
    )
    export_df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(folder)


def parse_lines(
    lines_df: DataFrame,
    spec: FeatureSpec,
    csv_format: CsvFormat = CsvFormat(),
    require_key: bool = False,
) -> DataFrame:
    """Parse each non-empty data line into a typed reading or a rejection reason.

    Columns not in the spec are ignored, and columns missing from a file are null.
    ``reject_reason`` is ``field_count``, the name of the first non-null field that fails to parse,
    or ``no_key`` if ``require_key`` is set and the machine ID or timestamp is missing. Rejected
    lines have null values and retain their ``line_text``.
    """
    parsers = {
        spec.time: lambda text: time_from_text(text, csv_format.time_format),
        spec.key: lambda text: text,
        **dict.fromkeys(spec.measured, number_from_text),
        **dict.fromkeys(spec.texts, lambda text: text),
        **dict.fromkeys(spec.flags, flag_from_text),
        spec.label: _parse_label,
    }
    field_names = {c: spec.field_name(c) for c in parsers}
    null_markers = csv_format.missing_markers

    def get_field_index(column: str) -> Column:
        return (
            (F.array_position("names", field_names[column]) - 1)
            .cast("int")
            .alias(column)
        )

    field_indices_df = _extract_headers(lines_df).select(
        "file_id", "width", *map(get_field_index, parsers)
    )
    quoted_df = _split_fields(lines_df, field_indices_df).withColumns(
        {c: F.get("fields", c) for c in parsers}
    )
    unquoted_df = with_many_columns(
        quoted_df, {column: unquote(F.col(column)) for column in parsers}
    )
    text_df = unquoted_df.withColumns(
        {f"_text_{c}": nullify_missing_markers(F.col(c), null_markers) for c in parsers}
    )
    typed_df = text_df.withColumns(
        {c: parse(F.col(f"_text_{c}")) for c, parse in parsers.items()}
    )

    reason = F.when(~F.col("well_formed"), "field_count")
    for column, name in field_names.items():
        reason = reason.when(
            F.expr(f"_text_{column} IS NOT NULL AND {column} IS NULL"), name
        )
    if require_key:
        reason = reason.when(F.isnull(spec.key) | F.isnull(spec.time), "no_key")
    return typed_df.withColumn("reject_reason", reason).selectExpr(
        *LINE_KEYS,
        "reject_reason",
        *(
            f"IF(reject_reason IS NULL, {column}, NULL) AS {column}"
            for column in parsers
        ),
        "IF(reject_reason IS NULL, NULL, line_text) AS line_text",
    )


def select_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid readings from the output of ``parse_lines``."""
    return parsed_df.where("reject_reason IS NULL").drop("reject_reason", "line_text")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file ID, line number, raw text and reason for each rejected line."""
    rejected_df = parsed_df.where("reject_reason IS NOT NULL")
    return rejected_df.select(*LINE_KEYS, "line_text", "reject_reason")


def infer_column_types(
    lines_df: DataFrame, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Infer the narrowest type that fits every value of each column, across all files.

    Repeated headers and lines with the wrong field count are ignored.
    """
    headers_df = _extract_headers(lines_df)
    value = F.col("value")
    value_counts_df = (
        _split_fields(lines_df, headers_df)
        .where("well_formed AND line_text != header_text")
        .select(F.inline(F.arrays_zip("names", "fields")).alias("column_name", "field"))
        .select("column_name", unquote(F.col("field")).alias("value"))
        .withColumn("value", nullify_missing_markers(value, csv_format.missing_markers))
        .groupBy("column_name")
        .agg(
            F.count(value).alias("present"),
            F.count_if(value.isNull()).alias("missing"),
            F.count(parse_integer(value)).alias("integers"),
            F.count(number_from_text(value)).alias("numbers"),
            F.count(flag_from_text(value)).alias("flags"),
        )
    )
    file_counts_df = (
        headers_df.select(F.explode("names").alias("column_name"))
        .groupBy("column_name")
        .count()
    )
    type_sql = """CASE present WHEN 0 THEN 'empty' WHEN integers THEN 'bigint'
                  WHEN numbers THEN 'double' WHEN flags THEN 'boolean' ELSE 'string' END"""
    return (
        file_counts_df.join(value_counts_df, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            f"{type_sql} AS inferred_type",
            "count AS files",
            "present AS present_values",
            "missing AS missing_values",
            "present - numbers AS non_numeric_values",
        )
    )


def infer_spec(
    lines_df: DataFrame, spec: FeatureSpec, csv_format: CsvFormat = CsvFormat()
) -> FeatureSpec:
    """Infer a spec that drops empty signals and adds all other populated columns as features."""
    populated_columns = (
        infer_column_types(lines_df, csv_format)
        .where("inferred_type != 'empty'")
        .where(~F.col("column_name").isin(spec.time_field, spec.key, spec.label))
        .select("column_name", "inferred_type")
        .take(csv_format.max_columns + 1)
    )
    if len(populated_columns) > csv_format.max_columns:
        raise ValueError(
            f"the files have more than max_columns={csv_format.max_columns} columns"
        )
    column_types = dict(sorted(populated_columns))
    signals = [*map(spec.field_name, spec.signals)]

    def get_extra_columns(*dtypes: str) -> tuple[str, ...]:
        return tuple(
            name
            for name, dtype in column_types.items()
            if dtype in dtypes and name not in signals
        )

    return replace(
        spec,
        signals=tuple(signal for signal in signals if signal in column_types),
        numbers=get_extra_columns("bigint", "double"),
        texts=get_extra_columns("string"),
        flags=get_extra_columns("boolean"),
        aliases=(),
    )


def _file_id() -> Column:
    delivery_number = F.regexp_extract(
        "file", r"(?i)(?:\A|/)(\d+)\.csv(?:\.gz)?\z", 1
    ).try_cast("bigint")
    return F.coalesce(delivery_number, F.xxhash64("file").bitwiseOR(-(2**63)))


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    column_names = F.transform(split_csv_line(F.col("line_text")), unquote)
    headers_df = lines_df.where("line_no = 1").select(
        "file_id",
        F.col("line_text").alias("header_text"),
        column_names.alias("names"),
        F.array_size(column_names).alias("width"),
    )
    return materialize(headers_df)


def _split_fields(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join data lines to their file's header, and add ``fields`` and ``well_formed`` columns."""
    data_lines_df = lines_df.where("line_no != 1 AND line_text != ''")
    return (
        join_lookup(data_lines_df, headers_df, ["file_id"], "left")
        # explode() blocks predicate pushdown, so downstream filters do not split the line again.
        .withColumn(
            "fields", F.explode(F.array(split_csv_line(F.col("line_text"))))
        ).withColumn(
            "well_formed", F.expr("coalesce(array_size(fields) = width, false)")
        )
    )


def _parse_label(text: Column) -> Column:
    number = number_from_text(text)
    return F.when(number == 0, 0).when(number == 1, 1)


def _normalize_column_name(name: Column) -> Column:
    """Convert a header name such as ``oil level (%)`` to a valid feature name."""
    return F.regexp_replace(
        F.regexp_replace(name, r"\W", "_"), r"\A(?![A-Za-z])", "column_"
    )
