"""Helpers for inspecting Spark query plans and generated code."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

from tests.conditions import settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_BYTES = 8_000


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return ``explain`` output with full column lists and AQE off, so every stage is planned."""
    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.debug.maxToStringFields": 10_000,
    }
    with settings(df.sparkSession, overrides), redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_max_method_bytes(df: DataFrame) -> int:
    """Return the bytecode size of the largest method produced by whole-stage codegen."""
    return max(
        map(
            int,
            re.findall(r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")),
        )
    )
