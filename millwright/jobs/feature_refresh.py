"""Incrementally refresh the stored training table, one batch of readings at a time.

Each machine's time series is split into *cells*, one per period. A cell's features depend on its
own readings and on a small *context*: the imputed look-back readings and the fill value for its
leading nulls. All contexts, and the global mean, are derived from one summary row per cell. A batch
therefore recomputes only the cells whose readings or context it changes, and the result is
identical to a full rebuild.

The store holds the ingested ``readings``, the summaries in ``cells``, the cells ``recomputed`` by
the last batch, and the ``features``. Machines are hashed into buckets, and a batch reads only the
affected buckets and periods. A few late-arriving readings can affect nearly every period, so
updates are merge-on-read: recomputed rows are appended, and cells with superseded rows are recorded
in ``replaced`` for ``read_features`` to filter on. A partition is compacted once at least half of
its existing rows are superseded.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType

from millwright.functions.values import finite_or_null_columns
from millwright.jobs.feature_table import drop_superseded_rows
from millwright.operators import scans
from millwright.operators.features import build_labelled_features
from millwright.operators.impute import forward_fill
from millwright.operators.series import Series
from millwright.operators.skew import (
    GroupSizes,
    join_lookup,
    json_literal,
    filter_new_keys,
)
from millwright.sources.scratch import (
    materialize,
    plain_encoding_options,
    create_scratch_folder,
    scratch_scope,
)
from millwright.sources.store import Draft, Store, collect_partition_values
from millwright.spec import ARRIVAL_COLUMN, DEFAULT_SPEC, FeatureSpec

# Readings with a null timestamp sort last in their series.
_NULL_TIME_PERIOD = 2**31 - 1
# Features of machines imputed with the global mean change with every batch. Store them under a
# dedicated period so that they do not force a rewrite of the other partitions.
_MEAN_IMPUTED_PERIOD = -(2**31) + 1
_MAX_BUCKETS = 10_000
_READINGS_PER_BUCKET = 50_000_000
_PERIOD_DAYS = 7
_ARRIVAL_MONTH_COLUMN = "_arrival_month"


@scratch_scope()
def refresh_features(
    store: Store,
    delivery: str,
    readings: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    period_days: int = _PERIOD_DAYS,
    buckets: int | None = None,
) -> None:
    """Apply a batch of new or late-arriving readings, identified by the name ``delivery``.

    An already applied batch is skipped; if it has grown since, only its new readings are added.
    The first batch fixes the number of machine ``buckets``, derived from its row count by default.
    """
    settings = _get_validated_settings(store, spec, period_days)
    applied_batches = store.notes.get("deliveries", {})
    fingerprint = readings.agg(_batch_fingerprint(spec)).first()[0]
    if applied_batches.get(delivery) == fingerprint:
        return

    buckets = (
        store.notes.get("buckets")
        or buckets
        or fingerprint[0] // _READINGS_PER_BUCKET + 1
    )
    period = F.floor(F.unix_date(F.to_date(spec.time)) / period_days).cast("int")
    partition_columns = {
        "period": F.coalesce(period, F.lit(_NULL_TIME_PERIOD)),
        "_bucket": F.pmod(F.xxhash64(spec.key), F.lit(min(buckets, _MAX_BUCKETS))),
    }
    new_readings = (
        spec.adopt(readings)
        .where(F.isnotnull(spec.key))
        .select(_stored_columns(spec))
        .withColumns(finite_or_null_columns(spec.measured) | partition_columns)
    )
    if delivery in applied_batches:
        partitions = collect_partition_values(
            new_readings.select(F.explode(_candidate_reading_partitions(F.lit(False)))),
            "col",
        )
        new_readings = materialize(
            filter_new_keys(new_readings, store.read("readings", partitions), spec.ids)
        )
    with store.update() as draft:
        cells = _update_cells(draft, _add_readings(draft, new_readings, spec), spec)
        _update_features(draft, cells, spec)
        draft.notes |= {"settings": settings, "buckets": buckets}
        draft.notes["deliveries"] = applied_batches | {delivery: fingerprint}


@scratch_scope()
def refresh_monthly(
    store: Store, readings: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> None:
    """Apply the readings in batches by calendar month of arrival, oldest first.

    The last month may be incomplete: the next run adds any later arrivals. Regardless of the number
    of months, one scan of ``readings`` finds the new or changed ones and a second stages them.
    """
    _get_validated_settings(store, spec, _PERIOD_DAYS)
    arrival_month = F.trunc(F.to_date(ARRIVAL_COLUMN), "month").alias(
        _ARRIVAL_MONTH_COLUMN
    )
    arrivals = spec.adopt(readings).select(*_stored_columns(spec), arrival_month)
    if pending_months := _find_pending_months(store, arrivals, spec):
        staged = _stage_by_month(
            arrivals.where(F.col(_ARRIVAL_MONTH_COLUMN).isin(pending_months))
        )
        for month in pending_months:
            batch = staged.where(F.col(_ARRIVAL_MONTH_COLUMN) == month)
            refresh_features(store, month.removesuffix("-01"), batch, spec)
    if not store.version:
        refresh_features(store, "empty", readings, spec)


def _get_validated_settings(store: Store, spec: FeatureSpec, period_days: int) -> dict:
    settings = {"spec": spec.to_dict(), "period_days": period_days}
    if store.version and store.notes.get("settings") != settings:
        raise ValueError(f"the table in {store.folder} was built with other settings")
    return settings


def _batch_fingerprint(spec: FeatureSpec) -> Column:
    """Return the row count and ID checksum aggregate used to detect an already applied batch."""
    return F.array(F.count("*"), F.bit_xor(F.xxhash64(*spec.ids)))


def _find_pending_months(
    store: Store, arrivals: DataFrame, spec: FeatureSpec
) -> list[str]:
    """Return the sorted start dates of months that are new or have changed since being applied."""
    stored_fingerprints = {
        f"{name}-01": fingerprint
        for name, fingerprint in store.notes.get("deliveries", {}).items()
    }
    fingerprint_map = json_literal(
        json.dumps(stored_fingerprints), MapType(StringType(), ArrayType(LongType()))
    )
    current_fingerprints = arrivals.groupBy(_ARRIVAL_MONTH_COLUMN).agg(
        _batch_fingerprint(spec).alias("content")
    )
    is_applied = F.col("content").eqNullSafe(
        fingerprint_map[F.col(_ARRIVAL_MONTH_COLUMN).cast("string")]
    )
    months = collect_partition_values(
        current_fingerprints.where(~is_applied), _ARRIVAL_MONTH_COLUMN
    )
    if None in months:
        raise ValueError(f"readings without {ARRIVAL_COLUMN} belong to no delivery")
    return sorted(months)


def _stage_by_month(arrivals: DataFrame) -> DataFrame:
    """Write and return a scratch copy partitioned by month, to enable partition pruning."""
    spark = arrivals.sparkSession
    path = f"{create_scratch_folder(spark, 'inbox')}/rows"
    arrivals.write.option("parquet.enable.dictionary", False).partitionBy(
        _ARRIVAL_MONTH_COLUMN
    ).parquet(path)
    return spark.read.schema(arrivals.schema).parquet(path)


def _stored_columns(spec: FeatureSpec) -> list[str]:
    return [*spec.row_keys, *spec.measured, *spec.texts, *spec.flags, spec.label]


def _cell_keys(spec: FeatureSpec) -> list[str]:
    return [spec.key, "_bucket", "period"]


def _feature_partition(period: Column) -> Column:
    """Return the ``features`` partition value for the given period and the row's bucket."""
    return period.cast("long") * _MAX_BUCKETS + F.col("_bucket")


def _reading_partition(is_sparse: Column) -> Column:
    """Return the ``readings`` partition value. Each period and bucket has two partitions.

    The second holds cells that were *sparse* in their batch, meaning that some measured column was
    entirely null. It therefore contains all readings of the mean-imputed machines, which can be
    read without scanning the other partition.
    """
    return (2 * _feature_partition(F.col("period")) + is_sparse.cast("int")).alias(
        "shelf"
    )


def _candidate_reading_partitions(sparse_only: Column) -> Column:
    return F.array(_reading_partition(sparse_only), _reading_partition(F.lit(True)))


@dataclass(frozen=True)
class _Selection:
    """A set of cells with their buckets, ``readings`` partitions (``shelves``) and row counts."""

    cells: DataFrame
    buckets: list[str]
    shelves: list[str]
    sizes: GroupSizes

    @classmethod
    def of(cls, cells: DataFrame, sparse_only: Column) -> "_Selection":
        buckets, partitions, total_size, max_size = cells.agg(
            F.collect_set(F.col("_bucket").cast("string")),
            F.flatten(
                F.collect_set(
                    _candidate_reading_partitions(sparse_only).cast("array<string>")
                )
            ),
            F.sum("size"),
            F.max("size"),
        ).first()
        return cls(
            cells, buckets, partitions, GroupSizes(total_size or 0, max_size or 0)
        )

    def readings(
        self, store: Store, spec: FeatureSpec, *columns: str | Column
    ) -> DataFrame:
        """Return the selected cells' stored readings, joined with the given cell columns."""
        stored = store.read("readings", self.shelves).drop("shelf")
        return join_lookup(
            stored,
            self.cells.select(*_cell_keys(spec), *columns),
            _cell_keys(spec),
            "inner",
        )


def _add_readings(
    draft: Draft, new_readings: DataFrame, spec: FeatureSpec
) -> _Selection:
    """Append new readings and return the affected cells."""
    is_sparse = F.lit(0).isin([F.count(column) for column in spec.measured])
    affected = new_readings.groupBy(_cell_keys(spec)).agg(
        _reading_partition(is_sparse), F.count("*").alias("size")
    )
    if "cells" in draft:
        previous_sizes = draft.read("cells").select(
            *_cell_keys(spec), F.col("size").alias("_before")
        )
        affected = affected.join(previous_sizes, _cell_keys(spec), "left")
        affected = affected.withColumn("size", F.expr("size + coalesce(_before, 0)"))
    affected = materialize(affected)
    with_partition = join_lookup(
        new_readings,
        affected.select(*_cell_keys(spec), "shelf"),
        _cell_keys(spec),
        "inner",
    )
    draft.append("readings", with_partition, partition_by="shelf")
    return _Selection.of(affected, F.lit(False))


def _summarize_cells(
    readings: DataFrame, sizes: GroupSizes, spec: FeatureSpec
) -> DataFrame:
    """Forward-fill within each cell and return one summary row per cell.

    ``tail`` holds the cell's last readings. Each measured column becomes a struct of its ``first``
    and ``last`` non-null values, its sum (``total``) and its number of leading nulls (``gap``).
    """
    cell_keys = _cell_keys(spec)
    filled = Series.of(readings, cell_keys, spec.order, sizes).scan(
        {"_position": scans.row_position(), "_size": scans.group_size()}
        | {f"_first_{column}": scans.first_non_null(column) for column in spec.measured}
        | {column: scans.last_non_null(column) for column in spec.measured}
    )
    in_tail = F.col("_size") - F.col("_position") < spec.look_back
    tail = F.collect_list(
        F.when(in_tail, F.struct("_position", *spec.order, *spec.measured))
    )
    summary_template = """struct(max(_first_{0}) AS first, max(IF(_position = _size, {0}, NULL)) AS last,
                        coalesce(sum({0}), 0) AS total, count_if({0} IS NULL) AS gap) AS {0}"""
    return filled.rows.groupBy(cell_keys).agg(
        F.count("*").alias("size"),
        F.sort_array(tail).alias("tail"),
        *(F.expr(summary_template.format(column)) for column in spec.measured),
    )


def _with_context(summaries: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the columns that depend on all of a machine's cells but not on the global mean.

    These are the cell's ``context``, the sums of its imputed values (``_filled``), whether the
    machine needs mean imputation (``mean_filled``), and its feature partition (``part``). A machine
    has one cell per period, so these windows do not grow with the number of readings.
    """
    machine_window = Window.partitionBy(spec.key).orderBy("period")

    def leading_fill_value(column: str) -> Column:
        previous_value = F.last(f"{column}.last", True).over(
            scans.frame_before_current_row(machine_window)
        )
        return F.coalesce(
            previous_value,
            F.first(f"{column}.first", True).over(
                scans.unbounded_frame(machine_window)
            ),
        )

    with_fill_values = summaries.withColumns(
        {f"_open_{c}": leading_fill_value(c) for c in spec.measured}
    )
    fields = [f"row.{column} AS {column}" for column in spec.order]
    fields += [
        f"coalesce(row.{column}, _open_{column}) AS {column}"
        for column in spec.measured
    ]
    filled_tail = F.expr(f"transform(tail, row -> struct({', '.join(fields)}))")
    preceding_readings = F.flatten(
        F.collect_list(filled_tail).over(
            machine_window.rowsBetween(-spec.look_back, -1)
        )
    )
    fill_values_sql = ", ".join(
        f"IF({c}.gap > 0, _open_{c}, NULL) AS {c}" for c in spec.measured
    )
    context = F.struct(
        F.slice(F.reverse(preceding_readings), 1, spec.look_back).alias("history"),
        F.expr(f"struct({fill_values_sql})").alias("opening"),
    )
    totals_sql = ", ".join(
        f"{c}.total + {c}.gap * _open_{c} AS {c}" for c in spec.measured
    )
    is_mean_imputed = F.expr(
        " OR ".join(f"_open_{column} IS NULL" for column in spec.measured)
    )
    return with_fill_values.select(
        *summaries.columns,
        context.alias("context"),
        F.expr(f"struct({totals_sql}) AS _filled"),
        is_mean_imputed.alias("mean_filled"),
        _feature_partition(
            F.when(is_mean_imputed, _MEAN_IMPUTED_PERIOD).otherwise(F.col("period"))
        ).alias("part"),
    )


def _update_cells(draft: Draft, affected: _Selection, spec: FeatureSpec) -> DataFrame:
    """Update the affected machines' cells and return all cells.

    ``old_part`` and ``old_size`` are set for new or changed cells and are null otherwise.
    """
    cell_keys = _cell_keys(spec)
    summaries = _summarize_cells(affected.readings(draft, spec), affected.sizes, spec)
    if "cells" not in draft:
        initial_cells = _with_context(summaries, spec).withColumn(
            "shelf", F.col("_bucket")
        )
        draft.replace("cells", initial_cells, partition_by="shelf")
        return draft.read("cells").selectExpr("*", "part AS old_part", "0L AS old_size")

    stored = draft.read("cells", affected.buckets).drop("shelf")
    machines = affected.cells.select(spec.key)
    machine_cells = stored.join(machines, spec.key, "left_semi")
    unchanged_summaries = machine_cells.join(
        affected.cells.select(cell_keys), cell_keys, "left_anti"
    ).select(summaries.columns)
    refreshed = _with_context(summaries.unionByName(unchanged_summaries), spec)
    cells = refreshed.unionByName(stored.join(machines, spec.key, "left_anti"))
    with_partition = cells.withColumn("shelf", F.col("_bucket"))
    draft.replace_partitions("cells", with_partition, "shelf", affected.buckets)

    state_sql = "struct(size, context, part)"
    updated = draft.read("cells", affected.buckets)
    compared = updated.join(
        stored.selectExpr(*cell_keys, f"{state_sql} AS _old"), cell_keys, "left"
    ).selectExpr(
        *updated.columns,
        f"IF({state_sql} <=> _old, NULL, coalesce(_old.part, part)) AS old_part",
        f"IF({state_sql} <=> _old, NULL, coalesce(_old.size, 0)) AS old_size",
    )
    other_buckets = set(draft.partitions("cells")) - set(affected.buckets)
    return compared.unionByName(
        draft.read("cells", other_buckets), allowMissingColumns=True
    )


def _update_features(draft: Draft, cells: DataFrame, spec: FeatureSpec) -> None:
    """Recompute features for changed cells and for cells imputed with a mean that has changed."""
    cell_keys = _cell_keys(spec)
    stored = draft.read("cells")
    mean_template = (
        "try_divide(sum(_filled.{0}), sum(IF(_filled.{0} IS NULL, 0, size)))"
    )
    means = dict(
        zip(
            spec.measured,
            stored.selectExpr(*map(mean_template.format, spec.measured)).first(),
        )
    )
    changed_mean_columns = [
        c for c in spec.measured if means[c] != draft.notes.get("means", means)[c]
    ]
    draft.notes["means"] = means
    stale = cells.where(
        " OR ".join(
            [
                "old_part IS NOT NULL",
                *(f"_filled.{column} IS NULL" for column in changed_mean_columns),
            ]
        )
    )
    required_columns = [
        *cell_keys,
        "size",
        "context",
        "mean_filled",
        "part",
        "old_part",
        "old_size",
    ]
    draft.replace("recomputed", stale.select(required_columns))
    stale = _Selection.of(draft.read("recomputed"), F.col("mean_filled"))

    cell_readings = stale.readings(
        draft, spec, "part", F.col("context.opening").alias("_opening")
    )
    # The history rows have no label, so they feed the windows and are then dropped.
    history = stale.cells.select(*cell_keys, "part", F.inline("context.history"))
    # Sorting the windows by part first avoids another sort of the wide rows on write.
    series = Series.of(
        cell_readings.unionByName(history, True),
        ["part", *cell_keys],
        spec.order,
        stale.sizes,
    )
    imputed = forward_fill(series, spec.measured).with_columns(
        {c: F.coalesce(c, f"_opening.{c}", F.lit(means[c])) for c in spec.measured}
    )
    features = build_labelled_features(imputed, spec, "period", "part")

    if "features" in draft:
        _invalidate_stale_features(draft, stale.cells, spec)
    versioned = features.withColumn("_version", F.lit(draft.version))
    draft.append("features", versioned, "part", **plain_encoding_options(versioned))


def _invalidate_stale_features(
    draft: Draft, stale_cells: DataFrame, spec: FeatureSpec
) -> None:
    """Write tombstones for stale cells and compact partitions that are at least half superseded."""
    if "_version" not in draft.read("features", []).columns:
        draft.replace(
            "features", draft.read("features").withColumn("_version", F.lit(0)), "part"
        )
    tombstones = stale_cells.select(
        spec.key,
        "period",
        F.coalesce("old_part", "part").alias("part"),
        F.lit(draft.version).alias("_valid_from"),
        F.coalesce("old_size", "size").alias("_rows"),
    ).where("_rows > 0")
    if "replaced" in draft:
        tombstones = (
            tombstones.unionByName(draft.read("replaced"))
            .groupBy(spec.key, "period", "part")
            .agg(
                F.max("_valid_from").alias("_valid_from"), F.sum("_rows").alias("_rows")
            )
        )
    # Collects at most one row per partition to the driver.
    partitions_to_compact = (
        tombstones.selectExpr("part", "0L AS kept", "_rows AS gone")
        .union(draft.read("cells").selectExpr("part", "size", "0L"))
        .union(stale_cells.selectExpr("part", "-size", "0L"))
        .groupBy("part")
        .agg(F.sum("kept").alias("kept"), F.sum("gone").alias("gone"))
        .where("gone > 0 AND gone >= kept")
        .collect()
    )
    if partitions_to_compact:
        live_partitions = [str(row.part) for row in partitions_to_compact if row.kept]
        live_rows = draft.read("features", live_partitions)
        if live_partitions:
            live_rows = drop_superseded_rows(live_rows, tombstones)
        draft.replace_partitions(
            "features",
            live_rows,
            "part",
            [str(row.part) for row in partitions_to_compact],
        )
    draft.replace(
        "replaced",
        tombstones.where(
            ~F.col("part").isin([row.part for row in partitions_to_compact])
        ),
    )
