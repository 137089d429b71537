"""Tests that splitting skewed groups reduces task size without changing results."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.operators import scans, skew
from millwright.operators.numbering import numbered
from millwright.operators.series import BLOCK_COLUMN, Series, last_rows
from millwright.operators.skew import (
    BROADCAST_BYTES_CONF_KEY,
    GROUP_ROWS_CONF_KEY,
    join_lookup,
)
from millwright.operators.split import GlobalRanking
from tests.compare import assert_same_rows, physical_plan, to_pandas
from tests.conditions import settings

SCHEMA = "machine STRING, time INT, id INT, value DOUBLE"


def generate_random_rows(num_rows: int) -> list[tuple]:
    rng = Random(3)
    return [
        (
            rng.choice(["hot", "hot", "hot", "warm", f"cold{rng.randrange(20)}"]),
            rng.choice([None, 5, 5, rng.randrange(-50, 50)]),
            row_id,
            rng.choice([None, None, None, 1e6 + rng.randrange(10) / 4]),
        )
        for row_id in range(num_rows)
    ]


def sort_in_series_order(pdf: pd.DataFrame, backwards: bool = False) -> pd.DataFrame:
    sorted_pdf = pdf.sort_values(["machine", "time", "id"], na_position="last")
    return sorted_pdf[::-1] if backwards else sorted_pdf


@pytest.mark.parametrize("group_rows", [1, 40, 10_000])
@pytest.mark.parametrize("backwards", [False, True])
def test_scans_match_pandas_groupby(spark, group_rows, backwards):
    df = spark.createDataFrame(generate_random_rows(400), SCHEMA)
    with settings(spark, {GROUP_ROWS_CONF_KEY: group_rows}):
        series = Series.of(df, ["machine"], ["time", "id"])
    assert series.is_split == (group_rows < 400)
    scanned = (series.reversed() if backwards else series).scan(
        {
            "position": scans.row_position(),
            "rows": scans.group_size(),
            "highest": scans.running_max("value"),
            "held": scans.last_non_null("value"),
            "opening": scans.first_non_null("value"),
            "previous": scans.previous_non_null("value"),
            "following": scans.next_non_null("value"),
            "moments": scans.running_moments("value"),
        }
    )
    actual = sort_in_series_order(
        to_pandas(scanned.rows.select("*", "moments.*")), backwards
    )
    reference_fns = {
        "position": lambda values: np.arange(1, len(values) + 1),
        "rows": len,
        "highest": lambda values: values.cummax().ffill(),
        "held": lambda values: values.ffill(),
        "opening": lambda values: values.bfill().iloc[0],
        "previous": lambda values: values.ffill().shift(1),
        "following": lambda values: values.bfill().shift(-1),
        "mean": lambda values: values.expanding().mean(),
        "m2": lambda values: (values - 1e6).expanding().var(ddof=0)
        * values.notna().cumsum(),
    }
    for name, reference_fn in reference_fns.items():
        expected = actual.groupby("machine").value.transform(reference_fn)
        np.testing.assert_allclose(
            actual[name], expected, rtol=1e-8, atol=1e-8, err_msg=name
        )


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.floats(-9, 9), min_size=12, max_size=70), st.integers(1, 30)
)
def test_look_back_spans_short_and_empty_blocks(spark, values, group_rows):
    df = spark.createDataFrame(
        [("hot", 0, n, value) for n, value in enumerate(values)], SCHEMA
    )
    with settings(spark, {GROUP_ROWS_CONF_KEY: group_rows}):
        series = Series.of(df, ["machine"], ["time", "id"])
    lagged = series.look_back(
        3,
        lambda window: {"third": F.expr("lag(value, 3) IGNORE NULLS").over(window)},
        counting=F.isnotnull("value"),
    )
    non_null_prefixes = (
        [v for v in values[:n] if v is not None] for n in range(len(values))
    )
    expected = [
        prefix[-3] if len(prefix) >= 3 else None for prefix in non_null_prefixes
    ]
    assert [row.third for row in lagged.rows.orderBy("id").collect()] == expected


def test_hot_key_with_identical_timestamps_is_split_into_blocks(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS machine", "0 AS time", "id"
    )
    series = Series.of(df, ["machine"], ["time", "id"])
    block_sizes = to_pandas(series.rows.groupBy(series.block_keys).count())
    assert block_sizes["count"].sum() == 300_000
    assert block_sizes["count"].max() < 300_000 / 25
    assert set(block_sizes.machine[block_sizes[BLOCK_COLUMN] > 0]) == {"hot"}


def test_group_row_limit_overrides_preferred_cuts_and_raises_above_max_cuts(
    spark, monkeypatch
):
    df = spark.range(200_000).selectExpr(
        "IF(id < 40000, -1, id % 5000) AS machine", "id"
    )
    monkeypatch.setattr(skew, "_PREFERRED_CUTS", 4)
    with settings(spark, {GROUP_ROWS_CONF_KEY: 2_000}):
        series = Series.of(df, ["machine"], ["id"])
        assert (
            to_pandas(series.rows.groupBy(series.block_keys).count())["count"].max()
            <= 2_000
        )
        monkeypatch.setattr(skew, "MAX_CUTS", 8)
        with pytest.raises(ValueError, match=GROUP_ROWS_CONF_KEY):
            Series.of(df, ["machine"], ["id"])


def test_last_rows_splits_skewed_group_for_large_limit(spark, as_if_huge):
    df = spark.range(1_500).selectExpr("0 AS machine", "id")
    tail_df = last_rows(df, ["machine"], ["id"], 1_200)
    assert BLOCK_COLUMN in physical_plan(tail_df) and sorted(to_pandas(tail_df).id) == [
        *range(300, 1_500)
    ]


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.createDataFrame(generate_random_rows(400), SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = numbered(df, [F.desc("id")], "place")
    assert dict(numbered_df.select("id", "place").collect()) == {
        n: 399 - n for n in range(400)
    }


def test_chained_scans_shuffle_once(spark, as_if_huge):
    series = Series.of(
        spark.createDataFrame(generate_random_rows(400), SCHEMA),
        ["machine"],
        ["time", "id"],
    )
    scanned = series.scan({"position": scans.row_position()}).scan(
        {"next": scans.next_non_null("position")}
    )
    assert physical_plan(scanned.rows).count("Exchange hashpartitioning") == 1


def test_last_rows_applies_limit_before_shuffle(spark):
    df = spark.createDataFrame(generate_random_rows(400), SCHEMA)
    tail_df = last_rows(df, ["machine"], ["time", "id"], 3)
    assert "3, Partial" in physical_plan(tail_df)
    expected = sort_in_series_order(to_pandas(df)).groupby("machine").tail(3)
    assert sorted(to_pandas(tail_df).id) == sorted(expected.id)


def test_global_ranking_selects_exactly_first_n_rows(spark, as_if_huge):
    df = spark.createDataFrame(generate_random_rows(400), SCHEMA)
    ranking = GlobalRanking(df, ["machine", "time", "id"])
    ids = sort_in_series_order(to_pandas(df)).id.tolist()
    assert dict(ranking.numbered().select("position", "id").collect()) == dict(
        enumerate(ids, 1)
    )
    for count in (0, 1, 137, 399, 400):
        assert set(to_pandas(df.where(ranking.first(count))).id) == set(ids[:count])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_is_too_large_to_broadcast(spark, as_if_huge, how):
    df = spark.createDataFrame([*generate_random_rows(400), (None, 1, -1, 0.0)], SCHEMA)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("cold3", 2), ("gone", 3)], "machine STRING, n INT"
    )
    joined_df = join_lookup(df, lookup_df, ["machine"], how)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "machine", how))


def test_lookup_is_broadcast_only_below_threshold(spark):
    df = spark.createDataFrame(generate_random_rows(50), SCHEMA)
    lookup_df = spark.createDataFrame(
        [("hot", "x" * 5_000)], "machine STRING, remark STRING"
    )
    for threshold, expect_broadcast in ((6_000, True), (4_000, False)):
        with settings(spark, {BROADCAST_BYTES_CONF_KEY: threshold}):
            plan = physical_plan(join_lookup(df, lookup_df, ["machine"], "left"))
        assert ("BroadcastHashJoin" in plan) == expect_broadcast
