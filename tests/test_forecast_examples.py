"""The next-failure lookahead adds no shuffle beyond the one that builds the training table."""

from millwright.jobs.forecasting import build_forecast_examples
from millwright.spec import DEFAULT_SPEC
from tests.conditions import track_shuffled_rows
from tests.fleet import make_hourly_readings


def test_forecast_examples_are_shuffled_once(spark):
    row_count = 12_000
    with track_shuffled_rows(spark) as shuffle_counts:
        train, test = build_forecast_examples(
            make_hourly_readings(spark, row_count), DEFAULT_SPEC
        )
        assert train.toArrow().num_rows > 3 * test.toArrow().num_rows > 0
    assert [count for count in shuffle_counts if count > row_count / 2] == [row_count]
