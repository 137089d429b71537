"""Multiple split boundaries over the same sort order are computed with a single shuffle."""

from millwright.operators.split import GlobalRanking
from tests.conditions import track_shuffled_rows


def test_finds_all_boundaries_with_one_shuffle(spark, as_if_huge):
    df = spark.range(500).selectExpr("id * 7 % 500 AS time")
    ranking = GlobalRanking(df, ["time"])
    limits = [0, 1, 100, 101, 100, 350, 499, 500, 600]
    with track_shuffled_rows(spark) as shuffle_counts:
        conditions = ranking.firsts(limits)
    assert sum(map(bool, shuffle_counts)) == 1
    for time, *within_limits in df.select("time", *conditions).collect():
        assert within_limits == [time < limit for limit in limits]
