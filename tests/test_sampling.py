"""Stratified sampling matches per-class bounded sampling without moving rows to one partition."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.sampling import bounded_sample, stratified_sample

CLASS_COUNTS = {0: 2_700, 1: 300}


def make_labelled_df(spark, rows_per_key: int) -> DataFrame:
    return spark.range(0, 3_000, 1, 6).selectExpr(
        f"id DIV {rows_per_key} AS key", "int(id < 300) AS y"
    )


@pytest.mark.parametrize("copies", [1, 3])
@pytest.mark.parametrize("quotas", [{0: 450, 1: 50}, {0: 1, 1: 300}])
def test_stratified_sample_matches_bounded_sample_per_class(spark, copies, quotas):
    df = make_labelled_df(spark, copies)
    actual = stratified_sample(df, ["key"], "y", quotas, CLASS_COUNTS).collect()
    for label, quota in quotas.items():
        expected = bounded_sample(
            df.where(F.col("y") == label), ["key"], quota
        ).collect()
        assert sorted(row for row in actual if row.y == label) == sorted(expected)
    assert len(actual) == sum(quotas.values())


def test_stratified_sample_preserves_partitioning(spark):
    sample_df = stratified_sample(
        make_labelled_df(spark, 1), ["key"], "y", {0: 450, 1: 50}, CLASS_COUNTS
    )
    key_partitions = sample_df.select("key", F.spark_partition_id()).collect()
    assert len(key_partitions) == 500 and all(
        partition_id == key // 500 for key, partition_id in key_partitions
    )
