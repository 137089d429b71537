"""Machine reliability analysis: failure episodes, time between failures and time to failure."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import HOUR, calendar_fields, elapsed_time
from millwright.functions.kernels import fit_weibull
from millwright.functions.values import is_labelled, all_not_null
from millwright.operators import scans
from millwright.operators.distributions import unpivot_non_null_signals
from millwright.operators.runs import find_runs
from millwright.operators.series import Series
from millwright.operators.skew import join_lookup
from millwright.sources.scratch import materialize
from millwright.spec import FeatureSpec

HORIZON = 6
LOOKAHEAD_COLUMNS = ("_position", "_size", "_failure")


def _build_labelled_series(
    readings_df: DataFrame, spec: FeatureSpec, extra_keys: Sequence[str] = ()
) -> Series:
    labelled_df = readings_df.where(
        all_not_null(spec.key, spec.time) & is_labelled(spec.label)
    )
    return Series.of(labelled_df, [spec.key, *extra_keys], spec.order)


def _find_label_runs(readings_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Find each machine's alternating runs of healthy and ``failing`` readings."""
    runs_df = find_runs(_build_labelled_series(readings_df, spec), [spec.label])
    return runs_df.withColumn("failing", F.col("value") == 1)


def find_failure_episodes(readings_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row per run of failing readings. Unlabelled readings do not end a run."""
    failing_runs_df = _find_label_runs(readings_df, spec).where("failing")
    return failing_runs_df.selectExpr(
        spec.key,
        "(run_no + 1) DIV 2 AS episode_no",
        *(f"first.{name} AS first_{name}" for name in spec.ids),
        f"first.{spec.time} AS start_ts",
        f"last.{spec.time} AS end_ts",
        "length AS readings",
        f"next.{spec.time} AS recovered_ts",
    )


def compute_machine_reliability(readings_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute each machine's failure rate, mean hours between failures and mean hours to recovery."""
    duration_hours = elapsed_time(f"first.{spec.time}", f"next.{spec.time}", HOUR)
    return (
        _find_label_runs(readings_df, spec)
        .withColumn("hours", duration_hours)
        .groupBy(spec.key)
        .agg(
            F.sum("length").alias("readings"),
            F.expr("sum(IF(failing, length, 0))").alias("failures"),
            F.expr("sum(IF(failing, length, 0)) / sum(length)").alias("failure_rate"),
            F.count_if("failing").alias("episodes"),
            F.expr("avg(IF(NOT failing AND run_no > 1, hours, NULL))").alias(
                "mean_hours_between"
            ),
            F.expr("avg(IF(failing, hours, NULL))").alias("mean_hours_to_recover"),
        )
    )


def fit_weibull_lifetimes(readings_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Fit a Weibull distribution per machine to the number of healthy readings between failures.

    A shape above 1 indicates wear-out. An ongoing lifetime is right-censored, and a machine needs
    complete lifetimes of at least two distinct lengths. Lifetimes are pre-aggregated by length:
    ``n`` readings yield fewer than ``sqrt(2n)`` distinct lengths, which bounds the data per task.
    """
    lifetimes_df = (
        _find_label_runs(readings_df, spec)
        .where("NOT failing AND run_no > 1")
        .groupBy(spec.key, "length")
        .agg(
            F.count("next").alias("complete"),
            F.count_if(F.isnull("next")).alias("censored"),
        )
    )
    machines_df = (
        lifetimes_df.groupBy(spec.key)
        .agg(
            F.sum("complete").alias("complete_lives"),
            F.sum("censored").alias("censored_lives"),
            F.count_if(F.col("complete") > 0).alias("lengths"),
            F.sort_array(
                F.collect_list(F.struct("length", "complete", "censored"))
            ).alias("lives"),
        )
        .where("lengths > 1")
    )

    @F.arrow_udf("array<double>")
    def fit_weibull_udf(batch: pa.Array) -> pa.Array:
        tables = (
            [column.to_numpy() for column in lifetimes.values.flatten()]
            for lifetimes in batch
        )
        return pa.array(
            [fit_weibull(*table) for table in tables], pa.list_(pa.float64())
        )

    return machines_df.withColumn("fit", fit_weibull_udf("lives")).selectExpr(
        spec.key,
        "complete_lives",
        "censored_lives",
        "fit[0] AS shape",
        "fit[1] AS scale",
    )


def with_failure_horizon(
    readings_df: DataFrame,
    spec: FeatureSpec,
    horizon: int = HORIZON,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the healthy readings with the number of readings until the machine's next failure.

    ``readings_to_failure`` and ``next_failure_ts`` are null if no failure follows. ``fails_soon``
    indicates a failure within ``horizon`` readings, and is null if too few readings follow to tell.
    ``extra_keys`` further partitions each machine's readings into independent series.
    """
    series = with_lookahead(_build_labelled_series(readings_df, spec, extra_keys), spec)
    return derive_failure_horizon(
        series.rows.select(*readings_df.columns, *LOOKAHEAD_COLUMNS), spec, horizon
    )


def with_lookahead(series: Series, spec: FeatureSpec) -> Series:
    """Add the ``LOOKAHEAD_COLUMNS``, counting only readings with a timestamp and a label.

    They hold the reading's position, the length of its series, and the position and timestamp of
    the next failure.
    """
    is_eligible = all_not_null(spec.time) & is_labelled(spec.label) & ~series.is_copy
    increment = F.when(is_eligible, 1).otherwise(0)
    failure = F.when(
        is_eligible & (F.col(spec.label) == 1), F.struct("_position", spec.time)
    )
    return (
        series.scan(
            {
                "_position": scans.running_sum(increment),
                "_size": scans.group_aggregate(F.sum, increment),
            }
        )
        .with_columns({"_failure": failure})
        .scan({"_failure": scans.next_non_null("_failure")})
    )


def truncate_lookahead(
    df: DataFrame, spec: FeatureSpec, is_before_cutoff: Column
) -> DataFrame:
    """Truncate each series after its last ``is_before_cutoff`` row, masking lookahead beyond it."""
    cutoffs_df = (
        df.where(is_before_cutoff)
        .groupBy(spec.key)
        .agg(F.max("_position").alias("_size"))
    )
    joined_df = join_lookup(
        df.drop("_size"), materialize(cutoffs_df), [spec.key], "inner"
    )
    observed_failure = F.expr("IF(_failure._position <= _size, _failure, NULL)")
    return (
        joined_df.where("_position <= _size")
        .withColumn("_failure", observed_failure)
        .select(df.columns)
    )


def derive_failure_horizon(
    df: DataFrame, spec: FeatureSpec, horizon: int = HORIZON
) -> DataFrame:
    """Derive the ``with_failure_horizon`` output from existing ``LOOKAHEAD_COLUMNS`` and drop them."""
    steps_sql = "_failure._position - _position"
    horizon_df = df.where(F.col(spec.label) == 0).selectExpr(
        "*",
        f"{steps_sql} AS readings_to_failure",
        f"_failure.{spec.time} AS next_failure_ts",
        f"""CASE WHEN {steps_sql} <= {horizon} THEN 1
                 WHEN _size - _position >= {horizon} THEN 0 END AS fails_soon""",
    )
    return horizon_df.drop(*LOOKAHEAD_COLUMNS)


def compute_pre_failure_profile(
    readings_df: DataFrame, spec: FeatureSpec, max_steps: int = 10
) -> DataFrame:
    """Compute signal deviations from each machine's healthy mean, 1 to ``max_steps`` before failure."""
    steps_before = F.expr(
        f"int(IF(readings_to_failure <= {max_steps}, readings_to_failure, NULL))"
    )
    healthy_df = with_failure_horizon(readings_df, spec).withColumn(
        "steps_before", steps_before
    )
    sums_df = (
        unpivot_non_null_signals(healthy_df, spec, spec.key, "steps_before")
        .groupBy(spec.key, "signal", "steps_before")
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    )
    baseline_window = Window.partitionBy(spec.key, "signal")
    return (
        sums_df.withColumn(
            "normal",
            F.sum("total").over(baseline_window) / F.sum("n").over(baseline_window),
        )
        .where("steps_before IS NOT NULL")
        .groupBy("signal", "steps_before")
        .agg(
            F.sum("n").alias("known_values"),
            F.expr("sum(total) / sum(n)").alias("mean_value"),
            F.expr("sum(total - n * normal) / sum(n)").alias("mean_shift"),
        )
    )


def compute_failure_rate_by_calendar(
    readings_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute failure rates over a cube of month, weekday and hour; -1 means "all" in subtotals."""
    dimensions = ["month", "day_of_week", "hour_of_day"]
    per_machine_df = (
        readings_df.where(F.isnotnull(spec.time) & is_labelled(spec.label))
        .withColumns(calendar_fields(spec.time))
        .groupBy(*dimensions, spec.key)
        .agg(F.count("*").alias("readings"), F.sum(spec.label).alias("failures"))
    )
    totals_df = per_machine_df.cube(*dimensions).agg(
        F.sum("readings").alias("readings"),
        F.sum("failures").alias("failures"),
        (F.sum("failures") / F.sum("readings")).alias("failure_rate"),
        F.count_distinct(spec.key).alias("machines"),
    )
    return totals_df.fillna(-1, dimensions)
