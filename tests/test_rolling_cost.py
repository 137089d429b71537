"""Rolling standard deviation reuses the window mean instead of recomputing it for each value."""

from dataclasses import replace

from millwright.operators.impute import build_machine_series
from millwright.operators.rolling import add_history_features
from millwright.spec import DEFAULT_SPEC
from tests.explained import get_explain_output
from tests.fleet import make_hourly_readings


def test_division_count_is_independent_of_window_size(spark):
    series = build_machine_series(make_hourly_readings(spark, 100), DEFAULT_SPEC)
    short_window_plan, long_window_plan = (
        get_explain_output(
            add_history_features(series, replace(DEFAULT_SPEC, window=n))
        )
        for n in (4, 12)
    )
    assert short_window_plan.count(" / ") == long_window_plan.count(" / ") > 0
