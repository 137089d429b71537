"""Tables maintained incrementally from the readings stream.

Readings are accepted however late they arrive, so event time cannot have a watermark. Where Spark's
state would then grow without bound, the output table serves as the state and only affected dates
are read back. Tables with one row per machine are hash-partitioned into buckets, and only affected
buckets are rewritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.clock import (
    HOUR,
    epoch_micros,
    from_epoch_micros,
    period_number,
)
from millwright.functions.values import (
    is_labelled,
    finite_or_null_columns,
    all_not_null,
)
from millwright.operators.skew import filter_new_keys
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, Store, collect_partition_values
from millwright.spec import ARRIVAL_COLUMN, DEFAULT_SPEC, FeatureSpec
from millwright.streaming.order import enforce_arrival_order
from millwright.streaming.sink import Sink

MACHINE_BUCKETS = 16


def _clean_readings(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    return readings.where(all_not_null(spec.key, spec.time)).withColumns(
        finite_or_null_columns(spec.signals)
    )


def _bucket(draft: Draft, spec: FeatureSpec, buckets: int) -> Column:
    """Return the hash bucket of a row's machine. The first micro-batch fixes the bucket count."""
    return F.pmod(
        F.xxhash64(spec.key), F.lit(draft.notes.setdefault("buckets", buckets))
    )


def start_ingest(
    readings: DataFrame, sink: Sink, spec: FeatureSpec = DEFAULT_SPEC
) -> StreamingQuery:
    """Deduplicate by machine and event time into ``readings``, partitioned by ``date``.

    The first arrival is kept. Readings with a null machine or event time go to ``quarantine``.
    """
    dedup_keys = [spec.key, spec.time]
    payload = F.struct(*spec.ids, ARRIVAL_COLUMN, *spec.signals, spec.label)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        valid_df = _clean_readings(batch_df, spec).withColumn(
            "date", F.to_date(spec.time)
        )
        deduplicated_df = (
            valid_df.groupBy(*dedup_keys, "date")
            .agg(F.min_by(payload, F.struct(ARRIVAL_COLUMN, *spec.ids)).alias("first"))
            .select(*dedup_keys, "first.*", "date")
        )
        if "readings" in draft:
            existing_df = draft.read(
                "readings", collect_partition_values(valid_df, "date")
            )
            deduplicated_df = filter_new_keys(deduplicated_df, existing_df, dedup_keys)
        draft.append("readings", deduplicated_df, partition_by="date")
        draft.append("quarantine", batch_df.where(~all_not_null(spec.key, spec.time)))

    return sink.start(readings, process_batch)


def start_hourly_rollup(
    readings: DataFrame, sink: Sink, spec: FeatureSpec = DEFAULT_SPEC
) -> StreamingQuery:
    """Maintain counts, sums, minimums and maximums per machine and hour in ``hours``.

    Use ``compute_hourly_rollup`` to derive the final statistics.
    """
    # Measure name -> (value for one reading, aggregate function that merges partial values).
    measures = {
        "readings": (F.lit(1), F.sum),
        "labelled": (is_labelled(spec.label).cast("int"), F.sum),
        "failures": (F.col(spec.label).eqNullSafe(1).cast("int"), F.sum),
    }
    for signal in spec.signals:
        measures[f"{signal}_known"] = (F.isnotnull(signal).cast("int"), F.sum)
        for name, agg_func in (("sum", F.sum), ("min", F.min), ("max", F.max)):
            measures[f"{signal}_{name}"] = (F.col(signal), agg_func)
    hour_start = from_epoch_micros(period_number(epoch_micros(spec.time), HOUR) * HOUR)
    measures_df = _clean_readings(readings, spec).select(
        spec.key,
        hour_start.alias("hour_start"),
        F.to_date(spec.time).alias("date"),
        *(value.alias(name) for name, (value, _) in measures.items()),
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        dates = collect_partition_values(batch_df, "date") if "hours" in draft else []
        combined_df = (
            batch_df.unionByName(draft.read("hours", dates)) if dates else batch_df
        )
        hourly_df = combined_df.groupBy(spec.key, "hour_start", "date").agg(
            *(agg_func(name).alias(name) for name, (_, agg_func) in measures.items())
        )
        draft.replace_partitions("hours", hourly_df, "date", dates)

    return sink.start(measures_df, process_batch)


def compute_hourly_rollup(store: Store, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return counts and each signal's mean, minimum and maximum per machine and hour."""
    statistics = [
        column
        for s in spec.signals
        for column in (
            f"try_divide({s}_sum, {s}_known) AS {s}_mean",
            f"{s}_min",
            f"{s}_max",
        )
    ]
    counts = ["readings", "labelled", "failures"]
    return store.read("hours").selectExpr(spec.key, "hour_start", *counts, *statistics)


def start_machine_state(
    readings: DataFrame,
    sink: Sink,
    spec: FeatureSpec = DEFAULT_SPEC,
    buckets: int = MACHINE_BUCKETS,
) -> StreamingQuery:
    """Upsert each machine's latest reading, non-null signals and failure time into ``machines``.

    Readings are ordered by event time, so a late arrival never overwrites newer values.
    Spark's state holds one row per machine, and the table is partitioned by ``bucket``.
    """
    sort_key = F.struct(*spec.order)
    state_df = (
        _clean_readings(readings, spec)
        .groupBy(spec.key)
        .agg(
            F.count("*").alias("readings"),
            *(F.max_by(name, sort_key).alias(f"last_{name}") for name in spec.ids),
            F.max(spec.time).alias("last_ts"),
            *(
                F.max_by(s, F.when(F.isnotnull(s), sort_key)).alias(s)
                for s in spec.signals
            ),
            F.max(F.when(F.col(spec.label) == 1, F.col(spec.time))).alias(
                "last_failure_ts"
            ),
        )
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        updates_df = batch_df.withColumn("bucket", _bucket(draft, spec, buckets))
        rebalanced_df = materialize(updates_df.hint("rebalance", "bucket"))
        draft.upsert("machines", rebalanced_df, [spec.key], partition_by="bucket")

    return sink.start(state_df, process_batch, mode="update")


def start_reporting_gaps(
    readings: DataFrame,
    sink: Sink,
    spec: FeatureSpec = DEFAULT_SPEC,
    silence: int = HOUR,
    buckets: int = MACHINE_BUCKETS,
) -> StreamingQuery:
    """Record each gap of more than ``silence`` microseconds in a machine's arrivals in ``gaps``.

    The current time is the latest arrival of any reading, so a machine that stops reporting has an
    open gap (``is_open``, null ``resumed_at``), which is closed if it resumes. Readings delivered
    out of arrival order are quarantined in ``out_of_order``.
    """
    arrival = epoch_micros(ARRIVAL_COLUMN)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        # No gap fits in a time bucket of length `silence`, so keep only its first and last arrival.
        intervals = materialize(
            enforce_arrival_order(batch_df, draft, ARRIVAL_COLUMN)
            .groupBy(spec.key, period_number(arrival, silence))
            .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
            .select(spec.key, "first", "last")
        )
        watermark = draft.notes["clocks"].get(ARRIVAL_COLUMN)
        intervals = intervals.where(F.isnotnull(spec.key))
        intervals = intervals.withColumn("bucket", _bucket(draft, spec, buckets))
        affected_buckets = (
            collect_partition_values(intervals, "bucket")
            if "last_arrivals" in draft
            else []
        )
        if affected_buckets:
            previous_arrivals = draft.read("last_arrivals", affected_buckets)
            intervals = intervals.unionByName(
                previous_arrivals.selectExpr("*", "last AS first")
            )
        last_arrivals = intervals.groupBy(spec.key, "bucket").agg(
            F.max("last").alias("last")
        )
        last_arrivals = last_arrivals.hint("rebalance", "bucket")
        draft.replace_partitions(
            "last_arrivals", last_arrivals, "bucket", affected_buckets
        )

        previous_end = F.lag("last").over(
            Window.partitionBy(spec.key).orderBy("first", "last")
        )
        closed_gaps = intervals.select(
            spec.key, previous_end.alias("last"), F.col("first").alias("resumed")
        )
        gaps = (
            closed_gaps.unionByName(
                draft.read("last_arrivals"), allowMissingColumns=True
            )
            .where(F.coalesce("resumed", F.lit(watermark)) - F.col("last") > silence)
            .select(
                spec.key,
                from_epoch_micros(F.col("last")).alias("silent_since"),
                from_epoch_micros(F.col("resumed")).alias("resumed_at"),
                F.isnull("resumed").alias("is_open"),
            )
        )
        draft.replace_partitions("gaps", gaps, "is_open", ["true"])

    return sink.start(
        readings.select(*spec.ids, spec.key, ARRIVAL_COLUMN), process_batch
    )
