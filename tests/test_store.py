"""Tests for atomic store updates and for the location and cleanup of shared scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from millwright.sources.scratch import materialize, scratch_scope, get_shared_folder
from millwright.sources.store import Store
from tests.compare import physical_plan
from tests.conditions import stop_before_publishing


def days(spark, *rows):
    dated_rows = [(name, date(2024, 1, day)) for name, day in rows]
    return spark.createDataFrame(dated_rows, "name STRING, date DATE")


def names(df) -> str:
    return "".join(sorted(row.name for row in df.collect()))


def test_multi_table_update_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.update() as draft:
        draft.replace("left", days(spark, ("a", 1)))
    with stop_before_publishing(), store.update() as draft:
        draft.replace("left", days(spark, ("b", 1)))
        draft.replace("right", days(spark, ("b", 1)))
        assert names(draft.read("left")) == "b"
    for snapshot in (store, Store(spark, str(tmp_path))):
        assert (snapshot.version, snapshot.tables, names(snapshot.read("left"))) == (
            1,
            ["left"],
            "a",
        )


def test_replace_partitions_preserves_other_partitions_and_old_versions(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    with store.update() as draft:
        draft.append("rows", days(spark, ("a", 1), ("b", 2), ("c", 3)), "date")
    with store.update() as draft:
        new_df = days(spark, ("d", 2), ("e", 1))
        draft.replace_partitions("rows", new_df, "date", ["2024-01-02", "2024-01-03"])
    assert names(store.read("rows")) == "ade"
    assert names(store.read("rows", ["2024-01-01"])) == "ae"
    assert store.read("rows", ["2024-01-03"]).dtypes == store.read("rows").dtypes
    assert names(Store(spark, str(tmp_path), version=1).read("rows")) == "abc"
    assert "PartitionFilters: [isnotnull(date" in physical_plan(
        store.read("rows").where("date = '2024-01-02'")
    )


def test_compaction_preserves_rows_and_lists_superseded_writes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for name in "abc":
        with store.update() as draft:
            draft.append("rows", days(spark, (name, 1)), "date")
    write_paths = sorted(map(str, tmp_path.glob("rows/*")))
    assert store.superseded() == []
    store.compact("rows")
    assert (names(store.read("rows")), len(store.read("rows").inputFiles())) == (
        "abc",
        1,
    )
    assert store.superseded() == write_paths


def test_merge_small_writes_skips_old_and_large_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("millwright.sources.store._SMALL_WRITE_BYTES", 10_000)
    store = Store(spark, str(tmp_path))
    for num_rows in (1, 20_000, 2, 3):
        with store.update() as draft:
            draft.append("rows", spark.range(num_rows, numPartitions=1))
    with store.update() as draft:
        draft.merge_small_writes("rows", after=1)
    write_versions = [
        Path(file).parent.name.split("-")[0] for file in store.read("rows").inputFiles()
    ]
    assert sorted(write_versions) == ["write=v1", "write=v2", "write=v5"]
    assert store.read("rows").count() == 20_006


def test_rejects_write_conflict_and_schema_mismatch(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.update() as draft:
        draft.append("rows", days(spark, ("a", 1)))
    with pytest.raises(FileExistsError), second_writer.update() as draft:
        draft.append("rows", days(spark, ("b", 1)))
    with pytest.raises(
        ValueError, match="columns of table rows"
    ), first_writer.update() as draft:
        draft.append("rows", spark.range(1))
    assert second_writer.refresh() and names(second_writer.read("rows")) == "a"


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not scratch_file.exists()


def test_local_mode_sets_default_checkpoint_dir_once():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        [get_shared_folder(session)] == [get_shared_folder(session)] == checkpoint_dirs
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
