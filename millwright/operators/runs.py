"""Detection of runs of consecutive equal values (gaps and islands)."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators import scans
from millwright.operators.series import Series


def find_runs(series: Series, columns: Sequence[str], min_length: int = 1) -> DataFrame:
    """Return one row per run in each of ``columns``, which must share a type. Nulls form runs too.

    The result has the series' keys, ``column_name``, the run's ``value`` and ``length``, and a
    1-based ``run_no`` (only meaningful if ``min_length`` is 1). ``first``, ``last`` and ``next`` are
    structs of the order columns for the run's first row, last row and following row, if any.

    Lengths are computed from the boundary rows, so a long run never has to fit in a single task.
    """
    order_key = F.struct(*series.order)
    with_neighbours = series.with_columns(
        {"_row": F.struct(order_key.alias("at"), *columns)}
    ).scan(
        {
            "_position": scans.row_position(),
            "_before": scans.previous_non_null("_row"),
            "_after": scans.next_non_null("_row"),
        }
    )
    boundary_structs_sql = ", ".join(
        f"""named_struct(
            'column_name', '{column}',
            'value', {column},
            'starts', _before IS NULL OR _before.{column} IS DISTINCT FROM {column},
            'ends', _after IS NULL OR _after.{column} IS DISTINCT FROM {column})"""
        for column in columns
    )
    boundaries_df = with_neighbours.rows.selectExpr(
        *series.block_keys,
        *series.order,
        "_position",
        "_after.at AS next",
        f"inline(array({boundary_structs_sql}))",
    ).where("starts OR ends" if min_length == 1 else "starts != ends")

    boundaries = replace(series, rows=boundaries_df, keys=(*series.keys, "column_name"))
    if boundaries.is_split:
        boundaries = boundaries.materialized()
    run_start = F.when(F.col("starts"), F.struct(order_key.alias("at"), "_position"))
    with_run_starts = boundaries.with_columns({"_start": run_start}).scan(
        {
            "_start": scans.last_non_null("_start"),
            "run_no": scans.running_sum(F.col("starts").cast("int")),
        }
    )
    return (
        with_run_starts.rows.where("ends")
        .select(
            *boundaries.keys,
            "value",
            "run_no",
            F.expr("_position - _start._position + 1").alias("length"),
            F.col("_start.at").alias("first"),
            order_key.alias("last"),
            "next",
        )
        .where(F.col("length") >= min_length)
    )
