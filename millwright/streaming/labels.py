"""Build labelled examples by joining streaming readings with their label reports.

A stream-stream join would hold a week of readings in Spark's state store and send every report
for one reading to the same task. Instead, both sides are buffered in Parquet tables partitioned by
expiry date, and each micro-batch runs a join that tolerates hot keys.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.clock import DAY, HOUR, add_micros
from millwright.functions.values import (
    is_labelled,
    finite_or_null_columns,
    all_not_null,
)
from millwright.operators.skew import join_lookup, filter_new_keys
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, collect_partition_values
from millwright.spec import ARRIVAL_COLUMN, DEFAULT_SPEC
from millwright.streaming.order import enforce_arrival_order
from millwright.streaming.sink import Sink

_READING_COLUMNS = (
    "reading_id",
    DEFAULT_SPEC.key,
    DEFAULT_SPEC.time,
    *DEFAULT_SPEC.signals,
)
_REPORT_COLUMNS = (DEFAULT_SPEC.label, "reported_at")


def start_label_join(
    readings: DataFrame,
    reports: DataFrame,
    sink: Sink,
    before: int = HOUR,
    after: int = 7 * DAY,
) -> StreamingQuery:
    """Join each labelled report to its reading and append it to ``examples`` once.

    A report matches if it is timestamped between ``before`` microseconds before and ``after``
    microseconds after its reading's arrival. Either stream may lag the other by any amount. A row
    that is out of order within its own stream could miss its match, so it is quarantined in
    ``out_of_order``.
    """
    cleaned_readings = readings.withColumns(
        finite_or_null_columns(DEFAULT_SPEC.signals)
    ).select(
        *_READING_COLUMNS,
        ARRIVAL_COLUMN,
        F.to_date(add_micros(ARRIVAL_COLUMN, after)).alias("expires")
    )
    labelled_reports = (
        reports.where(is_labelled(DEFAULT_SPEC.label) & all_not_null("reading_id"))
        .select("report_id", "reading_id", *_REPORT_COLUMNS)
        .withColumn("expires", F.to_date(add_micros("reported_at", before)))
    )
    in_join_window = F.col("reported_at").between(
        add_micros(ARRIVAL_COLUMN, -before), add_micros(ARRIVAL_COLUMN, after)
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_df = enforce_arrival_order(batch_df, draft, ARRIVAL_COLUMN, "reported_at")
        new_readings = batch_df.where(all_not_null(ARRIVAL_COLUMN)).select(
            cleaned_readings.columns
        )
        new_reports = batch_df.where(all_not_null("report_id")).select(
            labelled_reports.columns
        )
        candidate_readings = _update_join_buffer(
            new_readings, draft, "waiting_readings", "reported_at"
        )
        candidate_reports = _update_join_buffer(
            new_reports, draft, "waiting_reports", ARRIVAL_COLUMN
        )
        draft.append(
            "examples",
            _join_new_examples(
                candidate_readings, candidate_reports, in_join_window, draft
            ),
            "date",
        )

    return sink.start(
        cleaned_readings.unionByName(labelled_reports, allowMissingColumns=True),
        process_batch,
    )


def _update_join_buffer(
    new_df: DataFrame, draft: Draft, table: str, other_time_column: str
) -> DataFrame:
    """Return the new and buffered rows, retaining only those the other stream can still match.

    Expired rows are evicted from the buffer but are still returned for this micro-batch.
    """
    combined_df = new_df.unionByName(draft.read(table)) if table in draft else new_df
    watermark = draft.notes["clocks"].get(other_time_column)
    watermark_date = (
        "" if watermark is None else str(date(1970, 1, 1) + timedelta(watermark // DAY))
    )
    expired_dates = [day for day in draft.partitions(table) if day < watermark_date]
    unexpired_df = new_df.where(F.col("expires").cast("string") >= watermark_date)
    draft.replace_partitions(table, unexpired_df, "expires", expired_dates)
    return combined_df.drop("expires")


def _join_new_examples(
    readings: DataFrame, reports: DataFrame, in_join_window: Column, draft: Draft
) -> DataFrame:
    """Join the reports not yet in ``examples`` to their readings, adding the report ``date``."""
    unmatched_reports = reports.distinct().withColumn("date", F.to_date("reported_at"))
    if "examples" in draft:
        existing_examples = draft.read(
            "examples", collect_partition_values(unmatched_reports, "date")
        )
        unmatched_reports = filter_new_keys(
            unmatched_reports, existing_examples, ["report_id"]
        )
    unmatched_reports = materialize(unmatched_reports)
    reading_ids = unmatched_reports.select("reading_id").distinct()
    referenced_readings = materialize(
        join_lookup(readings, reading_ids, ["reading_id"], "left_semi")
    )
    joined_df = join_lookup(
        unmatched_reports, referenced_readings, ["reading_id"], "inner"
    ).where(in_join_window)
    return joined_df.select("report_id", *_READING_COLUMNS, *_REPORT_COLUMNS, "date")
