"""Per-machine resampling, time-window statistics, smoothing and stuck-sensor detection."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions import moments
from millwright.functions.clock import (
    HOUR,
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    period_number,
)
from millwright.functions.codegen import with_many_columns
from millwright.functions.values import finite_or_null_columns, all_not_null
from millwright.operators import scans
from millwright.operators.impute import build_timestamped_series
from millwright.operators.runs import find_runs
from millwright.operators.series import BLOCK_COLUMN, Series
from millwright.operators.skew import GroupSizes, repartition_by_row_count
from millwright.sources.scratch import materialize
from millwright.spec import FeatureSpec

# Length of a resampling time bucket, as a multiple of the forward-fill limit.
_HOLDS_PER_STRETCH = 16


def _select_timestamped_readings(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    valid_df = spec.adopt(readings).where(all_not_null(spec.key, spec.time))
    return valid_df.select(*spec.row_keys, *spec.signals).withColumns(
        finite_or_null_columns(spec.signals)
    )


def resample(
    readings: DataFrame, spec: FeatureSpec, step: int = 10 * MINUTE, fill_limit: int = 6
) -> DataFrame:
    """Resample each signal to its last non-null value at every multiple of ``step`` microseconds.

    A value is forward-filled to ``fill_limit`` grid points, so long idle periods produce no rows.
    Readings are first aggregated to one row per grid point; only those rows are replicated. Both
    steps share one shuffle by machine and time bucket. Each bucket also receives the earlier
    readings that are forward-filled into it.
    """
    df = _select_timestamped_readings(readings, spec)
    bucket_size = _HOLDS_PER_STRETCH * fill_limit
    slot = period_number(epoch_micros(spec.time) + (step - 1), step)
    bounds = (
        period_number(F.col("_slot") + offset, bucket_size)
        for offset in (0, fill_limit - 1)
    )
    bucketed_df = df.withColumn("_slot", slot).withColumn(
        "_stretch", F.explode(F.sequence(*bounds))
    )
    keys, total = [spec.key, "_stretch"], df.count()
    series = Series.of(bucketed_df, keys, spec.order, GroupSizes(total, total))

    def agg_latest(order: str) -> list:
        return [
            F.expr(f"max_by({s}, IF({s} IS NULL, NULL, {order})) AS {s}")
            for s in spec.signals
        ]

    slots_df = (
        series.spread(total * fill_limit)
        .rows.groupBy(*series.block_keys, "_slot")
        .agg(
            F.count("*").alias("_readings"),
            *agg_latest(f"struct({', '.join(spec.order)})"),
        )
    )
    if series.is_split:
        slots_df = repartition_by_row_count(slots_df, keys, total * fill_limit)
    recency = f"_slot * {series.last_block + 1} + {BLOCK_COLUMN}"
    grid_df = (
        slots_df.withColumn(
            "_grid", F.expr(f"explode(sequence(_slot, _slot + {fill_limit - 1}))")
        )
        .where(period_number(F.col("_grid"), bucket_size) == F.col("_stretch"))
        .groupBy(*keys, "_grid")
        .agg(
            F.expr("sum(IF(_grid = _slot, _readings, 0)) AS new_readings"),
            *agg_latest(recency),
        )
    )
    grid_time = from_epoch_micros(F.col("_grid") * step)
    return grid_df.select(
        spec.key, grid_time.alias("grid_ts"), "new_readings", *spec.signals
    )


def compute_hourly_statistics(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute each signal's trailing-hour count, mean, standard deviation and range per reading.

    A range frame rescans the whole hour for each row, which is quadratic for a machine that
    reports often. The trailing hour is always the rest of the previous clock hour plus the current
    one so far. Each reading is therefore copied into the next clock hour, and two running
    aggregates, one backwards over the copies and one forwards over the originals, are merged.
    """
    micros = epoch_micros(spec.time)
    replicated_df = (
        _select_timestamped_readings(readings, spec)
        .withColumn("_own", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "_hour": period_number(micros, HOUR) + F.expr("int(NOT _own)"),
                "_offset": F.pmod(micros, F.lit(HOUR)),
            }
        )
    )
    # Copies sort before originals at the same offset, excluding readings exactly one hour old.
    series = Series.of(
        replicated_df, [spec.key, "_hour"], ["_offset", "_own", *spec.ids]
    )

    def add_stats(
        source: Series, prefix: str, condition: str, **extra_scans: scans.Scan
    ) -> Series:
        values = {
            f"_{prefix}_{s}": F.expr(f"IF({condition}, {s}, NULL)")
            for s in spec.signals
        }
        moment_scans = {name: scans.running_moments(name) for name in values}
        count_scan = {f"_{prefix}": scans.running_sum(F.expr(f"int({condition})"))}
        return source.with_columns(values).scan(moment_scans | count_scan | extra_scans)

    previous = add_stats(series.reversed(), "earlier", "NOT _own").where(F.col("_own"))
    stats = add_stats(
        previous.reversed(), "current", "_own", _next=scans.next_non_null("_offset")
    )
    merge_exprs = {"_readings": F.expr("_earlier + _current")} | {
        s: moments.merged(f"_current_{s}", f"_earlier_{s}") for s in spec.signals
    }
    # Readings with the same timestamp all use the window statistics of the last one.
    last_peer_stats = F.when(
        F.expr("_next IS DISTINCT FROM _offset"), F.struct(*merge_exprs)
    )
    windowed_df = (
        replace(stats, rows=with_many_columns(stats.rows, merge_exprs))
        .with_columns({"_window": last_peer_stats})
        .scan({"_next": scans.next_non_null("_window")})
        .rows.withColumn("_window", F.coalesce("_window", "_next"))
    )
    results = {"window_readings": F.col("_window._readings")} | {
        f"{signal}_hour_{statistic}": value
        for signal in spec.signals
        for statistic, value in moments.stats_from_moments(f"_window.{signal}").items()
    }
    return with_many_columns(windowed_df, results).select(
        *spec.ids, spec.key, spec.time, *results
    )


def smooth(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Exponentially smooth each signal over the whole series, with the spec's window as span.

    A missing value leaves the level unchanged. No window function expresses the recurrence, so
    pandas computes it over the sorted rows one batch at a time. Each block of a hot machine is
    initialized with the exact level at the end of the previous block.
    """
    series = build_timestamped_series(
        _select_timestamped_readings(readings, spec), spec
    )
    signals = list(spec.signals)
    alpha = 2 / (spec.window + 1)
    keys = series.block_keys

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last smoothed row is prepended to the next batch to carry over its levels.
        last_row = None
        for batch in batches:
            batch_pdf = batch.select(keys + signals).to_pandas()
            pdf = pd.concat([last_row, batch_pdf], ignore_index=True)
            is_block_start = (pdf[keys] != pdf[keys].shift()).any(axis=1)
            blocks = pdf[signals].groupby(is_block_start.cumsum())
            pdf[signals] = (
                blocks.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
            )
            last_row = pdf.tail(1)
            levels = pdf.tail(len(batch))
            for signal in signals:
                batch = batch.append_column(
                    f"{signal}_smooth", pa.array(levels[signal])
                )
            yield batch

    def smooth_blocks(rows: DataFrame) -> DataFrame:
        schema = rows.withColumns(
            {f"{signal}_smooth": F.col(signal) for signal in signals}
        ).schema
        sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys, *spec.order)
        return sorted_df.mapInArrow(smooth_batches, schema)

    rows = series.rows
    if series.is_split:
        # Each initial level is a row with a null timestamp, which sorts first in its block.
        initial_levels = _compute_initial_levels(
            smooth_blocks(series.split_rows), spec, 1 - alpha
        )
        rows = rows.unionByName(materialize(initial_levels), allowMissingColumns=True)
    return (
        smooth_blocks(rows)
        .where(F.isnotnull(spec.time))
        .select(
            *spec.ids, spec.key, spec.time, *(f"{signal}_smooth" for signal in signals)
        )
    )


def _compute_initial_levels(
    df: DataFrame, spec: FeatureSpec, decay: float
) -> DataFrame:
    """Compute each block's exact initial level from independently smoothed blocks.

    Each such block started from its own first value instead of the previous block's level. That
    error shrinks by a factor of ``decay`` with every non-null value.
    """
    signals = list(spec.signals)
    key = spec.key
    block = BLOCK_COLUMN
    order = f"struct({', '.join(spec.order)})"
    summaries = df.groupBy(key, block).agg(
        *(
            F.expr(f"""struct(count({s}) AS known,
                              min_by({s}, IF({s} IS NULL, NULL, {order})) AS first,
                              max_by({s}_smooth, {order}) AS last) AS {s}""")
            for s in signals
        )
    )

    def propagate(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by(block)
        initial_levels = blocks.select([key, block])
        for signal in signals:
            level, levels = None, []
            for summary in blocks[signal].to_pylist():
                levels.append(level)
                if summary["known"]:
                    error = 0.0 if level is None else level - summary["first"]
                    level = summary["last"] + decay ** summary["known"] * error
            initial_levels = initial_levels.append_column(
                signal, pa.array(levels, pa.float64())
            )
        return initial_levels

    return summaries.groupBy(key).applyInArrow(
        propagate, df.select(key, block, *signals).schema
    )


def detect_stuck_sensors(
    readings: DataFrame, spec: FeatureSpec, sensors: Sequence[str], min_length: int = 5
) -> DataFrame:
    """Find runs in which a sensor repeats one value (``stuck``) or is null (``silent``)."""
    return find_runs(
        build_timestamped_series(readings, spec), sensors, min_length
    ).selectExpr(
        "column_name AS signal",
        *(f"first.{name} AS first_{name}" for name in spec.ids),
        spec.key,
        "IF(value IS NULL, 'silent', 'stuck') AS kind",
        f"first.{spec.time} AS start_ts",
        f"last.{spec.time} AS end_ts",
        "length AS readings",
        "value",
    )
