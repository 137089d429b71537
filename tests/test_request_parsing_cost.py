"""Generated code for parsing wide requests stays within the JVM's JIT method size limit."""

from dataclasses import replace

from pyspark.sql import functions as F

from millwright.sources.requests import (
    readings_to_requests,
    parse_requests,
    select_valid_requests,
)
from millwright.sources.scratch import materialize
from millwright.spec import DEFAULT_SPEC
from tests.explained import MAX_COMPILED_BYTES, get_max_method_bytes
from tests.fleet import make_hourly_readings


def test_wide_request_codegen_stays_within_jit_limit(spark):
    spec = replace(DEFAULT_SPEC, numbers=tuple(f"gauge_{n}" for n in range(6)))
    readings = make_hourly_readings(spark, 20).withColumns(
        dict.fromkeys(spec.measured, F.lit(1.5))
    )
    parsed = parse_requests(materialize(readings_to_requests(readings, spec)), spec)
    assert get_max_method_bytes(parsed) < MAX_COMPILED_BYTES
    assert [row.gauge_5 for row in select_valid_requests(parsed).collect()] == [
        1.5
    ] * 20
