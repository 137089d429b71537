"""Delivery scoring writes the merged history once and never materializes the features."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millwright.jobs import ingest
from millwright.jobs.deliveries import score_deliveries
from millwright.plans import inputs
from millwright.sources import scratch
from millwright.spec import DEFAULT_SPEC
from tests.compare import assert_same_rows
from tests.conditions import track_shuffled_rows
from tests.fleet import make_hourly_readings


def test_scoring_avoids_redundant_intermediate_writes(
    spark, awkward_folder, tmp_path, monkeypatch
):
    materialized_columns = []
    original_write = scratch._through_parquet

    def record_columns(df, folder):
        materialized_columns.extend(df.columns)
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_through_parquet", record_columns)
    forest = inputs.load_saved_forest(spark, awkward_folder)
    lines = inputs.load_csv_lines(spark, awkward_folder)
    history = inputs.readings(spark, awkward_folder)
    store = score_deliveries(forest, lines, history, str(tmp_path))

    file_metadata = map(pq.read_metadata, tmp_path.glob("readings/*/*/*.parquet"))
    assert (
        sum(metadata.num_rows for metadata in file_metadata)
        == store.read("readings").count()
    )
    assert materialized_columns and not set(materialized_columns) & set(
        DEFAULT_SPEC.history_features
    )


def test_history_is_shuffled_only_for_merge_write_and_imputation(
    spark, awkward_folder, tmp_path
):
    forest = inputs.load_saved_forest(spark, awkward_folder)
    lines = inputs.load_csv_lines(spark, awkward_folder)
    history = make_hourly_readings(spark, 5_000)
    with track_shuffled_rows(spark) as shuffle_counts:
        score_deliveries(forest, lines, history, str(tmp_path))
    assert sum(count >= 5_000 for count in shuffle_counts) == 3


@pytest.mark.parametrize(
    "with_history, with_lines", [(True, True), (True, False), (False, True)]
)
def test_single_step_load_matches_load_then_merge(
    spark, awkward_folder, tmp_path, with_history, with_lines
):
    lines = inputs.load_csv_lines(spark, awkward_folder)
    history = inputs.readings(spark, awkward_folder)
    lines = lines.union(lines.where("line_no % 3 = 0")).where(F.lit(with_lines))
    history = history.union(history.where("reading_id % 3 = 0")).where(
        F.lit(with_history)
    )
    two_step_store = ingest.load_history(history, str(tmp_path / "stepwise"))
    ingest.merge_deliveries(two_step_store, lines)
    single_step_store = ingest.load_history(
        history, str(tmp_path / "at_once"), lines=lines
    )

    assert single_step_store.tables == two_step_store.tables
    assert single_step_store.partitions("readings") == two_step_store.partitions(
        "readings"
    )
    for table in two_step_store.tables:
        assert_same_rows(single_step_store.read(table), two_step_store.read(table))
