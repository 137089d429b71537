"""Ingest CSV files by appending their rows or upserting them into the stored history."""

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.values import (
    is_labelled,
    finite_or_null_columns,
    all_not_null,
)
from millwright.operators.skew import join_lookup
from millwright.sources.csv import (
    LINE_KEYS,
    CsvFormat,
    select_accepted_lines,
    list_csv_files,
    parse_lines,
    read_csv_lines,
    select_rejected_lines,
)
from millwright.sources.scratch import materialize, scratch_scope
from millwright.sources.store import Store, collect_partition_values
from millwright.spec import ARRIVAL_COLUMN, DEFAULT_SPEC, FeatureSpec

_MAX_FILES_PER_BATCH = 20_000


def ingest_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    csv_format: CsvFormat = CsvFormat(),
) -> Store:
    """Run ``ingest_csv_lines`` on a folder, skipping already ingested files without opening them.

    A large backlog is loaded and published in batches of at most ``_MAX_FILES_PER_BATCH`` files.
    """
    store = Store(spark, output_folder)
    files = list_csv_files(spark, csv_folder)
    if "files" in store:
        files = files.join(store.read("files"), "file_id", "left_anti")
    for batch in batched(files.toLocalIterator(), _MAX_FILES_PER_BATCH):
        with scratch_scope():
            lines = read_csv_lines(spark, csv_folder, [row.file for row in batch])
            store = ingest_csv_lines(lines, output_folder, spec, csv_format)
    return store


@scratch_scope()
def ingest_csv_lines(
    lines: DataFrame,
    output_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    csv_format: CsvFormat = CsvFormat(),
) -> Store:
    """Append valid lines from new files to ``readings`` and invalid lines to ``quarantine``.

    The ``files`` table is committed together with the rows, so each file is ingested exactly once,
    even when an interrupted run is retried.
    """
    store = Store(lines.sparkSession, output_folder)
    if "files" in store:
        lines = join_lookup(lines, store.read("files"), ["file_id"], "left_anti")
        if lines.isEmpty():
            return store
    parsed = materialize(parse_lines(lines, spec, csv_format))
    with store.update() as draft:
        draft.append("readings", select_accepted_lines(parsed))
        draft.append("quarantine", select_rejected_lines(parsed))
        draft.append("files", lines.select("file_id").distinct())
    return store


def read_ingested_lines(store: Store) -> DataFrame:
    """Return one row per ingested line, with either its parsed reading or its ``reject_reason``."""
    rejected = store.read("quarantine").drop("line_text")
    return rejected.unionByName(store.read("readings"), allowMissingColumns=True)


def load_history(
    readings: DataFrame,
    output_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    lines: DataFrame | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> Store:
    """Initialize the history table, deduplicating by machine and time to keep the latest arrival.

    Readings with a null machine or time go to ``keyless_readings``. An existing table is not
    reloaded, since later batches may have been merged into it.

    Any CSV ``lines`` are passed to ``merge_deliveries``. A new table is then aggregated and written
    together with them in one pass, avoiding an intermediate write and read.
    """
    store = Store(readings.sparkSession, output_folder)
    received = None
    if "readings" not in store:
        has_key = all_not_null(spec.key, spec.time)
        label = F.when(is_labelled(spec.label), F.col(spec.label))
        received = (
            spec.adopt(readings)
            .where(has_key)
            .withColumns(
                {
                    **finite_or_null_columns(spec.measured),
                    spec.label: label,
                    **_arrival_order_columns(spec),
                }
            )
            .select(
                spec.key,
                spec.time,
                *_value_columns(spec),
                *_arrival_order_columns(spec),
            )
        )
        with store.update() as draft:
            if lines is None:
                draft.replace(
                    "readings",
                    _get_latest_readings(received, spec),
                    partition_by="date",
                )
            draft.replace("keyless_readings", readings.where(~has_key))
    if lines is not None:
        merge_deliveries(store, lines, spec, csv_format, received)
    return store


@scratch_scope()
def merge_deliveries(
    store: Store,
    lines: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    csv_format: CsvFormat = CsvFormat(),
    received: DataFrame | None = None,
) -> None:
    """Upsert CSV lines into the ``load_history`` table, rewriting only affected date partitions.

    For duplicate keys, the last line of the file with the highest ID takes precedence. Each row
    records its source line, so the merge is idempotent and independent of file order and batching.
    Invalid lines and lines without a key go to ``quarantine``. On the initial load,
    ``load_history`` passes its not yet written readings as ``received``.
    """
    parsed = materialize(parse_lines(lines, spec, csv_format, require_key=True))
    updates = select_accepted_lines(parsed)
    date = F.to_date(spec.time).alias("date")
    dates = collect_partition_values(updates.select(date), "date")
    if received is None:
        existing = store.read("readings", dates)
        order_columns = LINE_KEYS
        in_history = F.col("in_history").eqNullSafe(True)
    else:
        existing = received
        order_columns = (*LINE_KEYS, *_arrival_order_columns(spec))
        in_history = F.isnull("file_id")
    # Historical readings have null line keys. Nulls sort first, so any CSV line takes precedence.
    latest = F.max_by(
        F.struct(*_value_columns(spec), *LINE_KEYS), F.struct(*order_columns)
    )
    merged = (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy(spec.key, spec.time)
        .agg(latest.alias("winner"), F.bool_or(in_history).alias("in_history"))
        .select(spec.key, spec.time, "winner.*", "in_history", date)
    )
    rejected = select_rejected_lines(parsed)
    if "quarantine" in store:
        rejected = rejected.join(store.read("quarantine"), list(LINE_KEYS), "left_anti")
    with store.update() as draft:
        draft.replace_partitions("readings", merged, "date", dates)
        draft.append("quarantine", rejected)


def read_merged_readings(store: Store, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Read the merged table with each row's ``outcome``: ``kept``, ``updated`` or ``inserted``."""
    outcome = "CASE WHEN file_id IS NULL THEN 'kept' WHEN in_history THEN 'updated' ELSE 'inserted'"
    return store.read("readings").selectExpr(
        spec.key, spec.time, *_value_columns(spec), f"{outcome} END AS outcome"
    )


def _value_columns(spec: FeatureSpec) -> list[str]:
    return [*spec.measured, *spec.texts, *spec.flags, spec.label]


def _arrival_order_columns(spec: FeatureSpec) -> dict[str, Column]:
    """Return the arrival order sort keys, prefixed to avoid collisions with CSV columns."""
    return {f"_{column}": F.col(column) for column in (ARRIVAL_COLUMN, *spec.ids)}


def _get_latest_readings(received: DataFrame, spec: FeatureSpec) -> DataFrame:
    return (
        received.groupBy(spec.key, spec.time)
        .agg(
            F.max_by(
                F.struct(*_value_columns(spec)), F.struct(*_arrival_order_columns(spec))
            ).alias("v")
        )
        .selectExpr(
            spec.key,
            spec.time,
            "v.*",
            *(f"bigint(NULL) AS {column}" for column in LINE_KEYS),
            "true AS in_history",
            f"date({spec.time}) AS date",
        )
    )
