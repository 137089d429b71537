"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.files import HadoopFileSystem, TemporaryFolder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder, deleted when the enclosing ``scratch_scope`` or Spark exits."""
    folder = _create_temp_folder(spark, purpose)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    return HadoopFileSystem(spark, parent).make_temporary_folder(
        parent, f"millwright-{purpose}"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Intended for jobs that write their results elsewhere. DataFrames built inside the block must
    not be used after it exits.
    """
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint, but allows column pruning on later reads.
    """
    return _through_parquet(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit. Intended for large tables."""
    folder = _create_temp_folder(rows.sparkSession, "table")
    try:
        yield _through_parquet(rows, folder.location)
    finally:
        folder.remove()


def plain_encoding_options(rows: DataFrame) -> dict[str, bool]:
    """Return Parquet options that disable dictionary encoding for double columns.

    For derived values, building dictionaries takes a third of the write time with no benefit.
    """
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    return {f"parquet.enable.dictionary#{name}": False for name in double_columns}


def _through_parquet(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.options(**plain_encoding_options(rows)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Intended for a sequence of table writes, whose shuffle files would otherwise fill the
    executors' disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
