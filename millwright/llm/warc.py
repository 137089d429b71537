"""Write pages to WARC archives and index archive records."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.scans import group_aggregate, running_sum
from millwright.operators.series import Series
from millwright.sources.files import HadoopFileSystem
from millwright.sources.scratch import materialize

_VERSION_PREFIX = "WARC/1."
_BLANK_LINE = "\r\n\r\n"
_RESOURCE_HEADER = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:uuid:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Content-Length: %d"
)


def build_resource_record(
    captured_at: datetime,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> Column:
    """Format a page as a WARC resource record; ``write_archives`` adds the trailing blank line.

    The record id is derived from the page's id and URL. Null HTML becomes an empty content block, a
    null URL becomes ``about:blank``, and line breaks are stripped from URLs.
    """
    target_uri = F.coalesce(F.translate(url, "\r\n", ""), F.lit("about:blank"))
    id_hash = F.md5(F.concat_ws(" ", F.col(id_column).cast("string"), target_uri))
    uuid = F.regexp_replace(id_hash, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    block = F.coalesce(html, F.lit(""))
    header = F.format_string(
        _RESOURCE_HEADER, uuid, date, target_uri, F.octet_length(block)
    )
    return F.concat(header, F.lit(_BLANK_LINE), block)


def write_archives(
    records: DataFrame,
    folder: str,
    partition_columns: Sequence[str] = (),
    compression: str = "gzip",
) -> None:
    """Write the ``record`` column to a new folder, one archive per partition, preserving row order.

    Each of the ``partition_columns`` adds a level of ``name=value`` directories.
    """
    writer = records.select(*partition_columns, "record").write.partitionBy(
        *partition_columns
    )
    writer.option("zlib.compress.level", "BEST_SPEED").text(
        folder, compression, _BLANK_LINE
    )


def index_archives(
    spark: SparkSession, folder: str, salvage: bool = False
) -> DataFrame:
    """Recursively index the files under ``folder``, returning one row per record.

    The columns are ``archive`` (the file's relative path), ``offset``, ``length``, ``digest`` (the
    record's SHA-256), ``record_id`` and ``target_uri``. Offsets, lengths and digests refer to the
    decompressed data. Uncompressed files are read in splits.

    A file that cannot be fully read fails the job. With ``salvage``, intended for auditing a
    replica, it is instead indexed up to the last successful read. The audit then reports all later
    records as missing, and the record at the truncation point, whose last byte is not counted, as
    altered. Never use ``salvage`` on the original: identically truncated files would appear intact.

    A record extends to the next line that starts with a WARC version. Length headers are ignored,
    so one corrupt record cannot hide the others, and every byte belongs to exactly one row.
    Unparseable data gets null header fields, records nested in another record's content block are
    also indexed, and empty files produce no rows.
    """
    separator = f"\n{_VERSION_PREFIX}"
    value = F.col("value")
    reader = spark.read.option("ignoreCorruptFiles", salvage)
    raw_df = reader.text(folder, lineSep=separator, recursiveFileLookup=True)
    prefix = F.when(value.startswith(_VERSION_PREFIX), "").otherwise(_VERSION_PREFIX)
    record = F.concat(prefix, value, F.when(value.endswith("\n"), "").otherwise("\n"))
    header = F.substring_index(value, _BLANK_LINE, 1)

    def extract_header_field(name: str) -> Column:
        return F.nullif(
            F.regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
        )

    hashed_df = raw_df.select(
        HadoopFileSystem(spark, folder).scanned_path_below(folder).alias("archive"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (F.octet_length(value) + len(separator)).cast("long").alias("step"),
        F.sha2(record, 256).alias("digest"),
        extract_header_field("WARC-Record-ID").alias("record_id"),
        extract_header_field("WARC-Target-URI").alias("target_uri"),
    )
    series = Series.of(materialize(hashed_df), ["archive"], ["split", "place"])
    cumulative_df = series.scan(
        {"passed": running_sum("step"), "total": group_aggregate(F.sum, "step")}
    ).rows
    offset = F.greatest(
        F.col("passed") - F.col("step") - len(_VERSION_PREFIX), F.lit(0)
    )
    end = F.least(
        F.col("passed") - len(_VERSION_PREFIX), F.col("total") - len(separator)
    )
    index_df = cumulative_df.withColumns({"offset": offset, "length": end - offset})
    return index_df.select(
        "archive", "offset", "length", "digest", "record_id", "target_uri"
    )
