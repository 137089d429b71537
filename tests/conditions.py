"""Test context managers for config overrides, fault injection and stage metrics."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from millwright.sources.files import HadoopFileSystem


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Set Spark session configs for the block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def stop_before_publishing() -> Iterator[None]:
    """Make the enclosed job fail after writing all its files, just before it commits."""

    def fail_publish(*_: object) -> None:
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(HadoopFileSystem, "publish_text", fail_publish)
        yield


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with each stage's input record count."""
    return _track_stage_metric(spark, "inputRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            counts.append(getattr(status_store.lastStageAttempt(stage_id), metric)())
