"""Sessionize a stream of high scores into one alert per machine and incident."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.clock import MINUTE, epoch_micros, period_number, add_micros
from millwright.functions.values import all_finite, is_alert
from millwright.operators.scans import (
    frame_before_current_row,
    frame_through_current_row,
)
from millwright.operators.skew import filter_new_keys
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, collect_partition_values
from millwright.streaming.sink import Sink

_ALERT_KEYS = ["model_version", "machine_id"]


def start_risk_alerts(
    score_log: DataFrame, sink: Sink, quiet: int = 30 * MINUTE
) -> StreamingQuery:
    """Maintain one row per incident in ``alerts``, split on gaps over ``quiet`` microseconds.

    A late score may extend an alert or merge two, however old, whereas a watermarked session window
    would drop it. The alerts table therefore serves as the state. It is partitioned by the last
    ``date`` on which an alert can be extended, so alerts older than the batch are not rewritten.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_scores = batch_df.distinct()
        if "counted" in draft:
            processed_ids = draft.read(
                "counted", collect_partition_values(batch_df, "date")
            )
            new_scores = filter_new_keys(new_scores, processed_ids, ["score_id"])
        new_scores = materialize(new_scores)
        draft.append(
            "counted", new_scores.select("score_id", "date"), partition_by="date"
        )

        # Scores in the same time bucket of length `quiet` always share an incident. Pre-aggregating
        # them bounds the rows per machine by the time range, regardless of its score volume.
        point_intervals = new_scores.selectExpr(
            *_ALERT_KEYS,
            "ts AS start_ts",
            "ts AS end_ts",
            "1 AS high_scores",
            "score AS peak_score",
        )
        intervals = _merge_intervals(
            point_intervals.withColumn(
                "group", period_number(epoch_micros("start_ts"), quiet)
            )
        )
        affected_dates = []
        if "alerts" in draft and (
            dates := collect_partition_values(new_scores, "date")
        ):
            affected_dates = [
                date for date in draft.partitions("alerts") if date >= min(dates)
            ]
            intervals = intervals.unionByName(
                draft.read("alerts", affected_dates).drop("date")
            )
        alerts = _sessionize_incidents(intervals, quiet).withColumn(
            "date", F.to_date(add_micros("end_ts", quiet))
        )
        draft.replace_partitions("alerts", alerts, "date", affected_dates)

    high_scores = score_log.where(all_finite(["score"]) & is_alert("score"))
    scores_with_date = high_scores.select(
        "score_id", *_ALERT_KEYS, "ts", "score", F.to_date("ts").alias("date")
    )
    return sink.start(scores_with_date, process_batch)


def _sessionize_incidents(intervals: DataFrame, quiet: int) -> DataFrame:
    """Merge intervals that overlap or are at most ``quiet`` microseconds apart."""
    window = Window.partitionBy(_ALERT_KEYS).orderBy("start_ts", "end_ts")
    gap = epoch_micros("start_ts") - F.max(epoch_micros("end_ts")).over(
        frame_before_current_row(window)
    )
    flagged_df = intervals.withColumn("begins", gap > quiet)
    return _merge_intervals(
        flagged_df.withColumn(
            "group", F.count_if("begins").over(frame_through_current_row(window))
        )
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Aggregate to one interval per model version, machine and ``group``."""
    merged_df = intervals.groupBy(*_ALERT_KEYS, "group").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("high_scores").alias("high_scores"),
        F.max("peak_score").alias("peak_score"),
    )
    return merged_df.drop("group")
