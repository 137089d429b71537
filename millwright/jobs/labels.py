"""Merge late-arriving labels from technician reports into the stored readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import is_labelled
from millwright.operators.skew import join_lookup
from millwright.sources.scratch import materialize, scratch_scope
from millwright.sources.store import Store, collect_partition_values
from millwright.spec import ARRIVAL_COLUMN, DEFAULT_SPEC

_LABEL = DEFAULT_SPEC.label


def _init_label_provenance(readings: DataFrame) -> DataFrame:
    """Add the columns that track each reading's original label and source report."""
    return readings.selectExpr(
        "*",
        f"{_LABEL} AS stored_label",
        "bigint(NULL) AS report_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS reported_at",
    )


def relabel(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Update each reading's label from its latest report with a valid label.

    The result records that report and the original ``stored_label``, so further reports can be
    applied later, even out of order. Reports are deduplicated to one per reading before the join.
    """
    if "report_id" not in readings.columns:
        readings = _init_label_provenance(readings)
    fields = ("reported_at", "report_id", _LABEL)
    latest_reports = (
        reports.where(is_labelled(_LABEL))
        .groupBy("reading_id")
        .agg(F.max(F.struct(*fields)).alias("verdict"))
    )
    latest = F.greatest(F.struct(*fields), "verdict")
    joined = readings.join(latest_reports, "reading_id", "left")
    return joined.withColumns({field: latest[field] for field in fields}).select(
        readings.columns
    )


def copy_readings(readings: DataFrame, output_folder: str) -> Store:
    """Create a copy of the readings that supports label updates, unless one already exists."""
    store = Store(readings.sparkSession, output_folder)
    if "readings" not in store:
        with_date = _init_label_provenance(readings).withColumn(
            "date", F.to_date(ARRIVAL_COLUMN)
        )
        with store.update() as draft:
            draft.replace("readings", with_date, partition_by="date")
    return store


@scratch_scope()
def apply_reports(store: Store, reports: DataFrame) -> None:
    """Update labels in the ``copy_readings`` table, rewriting only affected date partitions.

    Reports with no matching reading are saved to ``unmatched_reports`` and retried on the next run.
    The update is idempotent and independent of report order and batching.
    """
    if "unmatched_reports" in store:
        reports = reports.unionByName(store.read("unmatched_reports"))
    reports = materialize(reports.distinct())
    stored = store.read("readings").select("reading_id", "date")
    matched = materialize(
        stored.join(reports.select("reading_id").distinct(), "reading_id")
    )
    dates = collect_partition_values(matched, "date")
    unmatched = join_lookup(reports, matched, ["reading_id"], "left_anti").select(
        reports.columns
    )
    with store.update() as draft:
        relabelled = relabel(draft.read("readings", dates), reports)
        draft.replace_partitions("readings", relabelled, "date", dates)
        draft.replace("unmatched_reports", unmatched)


def get_label_outcomes(relabelled: DataFrame) -> DataFrame:
    """Return each reading's label, source report and relabelling ``outcome``."""
    outcome = (
        F.when(F.isnull("report_id"), "unreported")
        .when(~is_labelled("stored_label"), "filled")
        .when(F.col("stored_label") == F.col(_LABEL), "confirmed")
        .otherwise("corrected")
    )
    return relabelled.select(
        "reading_id", _LABEL, "report_id", outcome.alias("outcome")
    )
