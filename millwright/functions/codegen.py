"""Whole-stage codegen workaround for very wide projections."""

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_many_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply ``withColumns`` with hundreds of operations per row. The first column should be cheap.

    Whole-stage codegen emits a single method, and the JVM never JIT-compiles methods over 8,000
    bytes, making wide projections four times slower. A projection containing a lambda is compiled
    separately into many small methods, so the first column is wrapped in an identity lambda.
    """
    first_column = islice(columns.items(), 1)
    wrapped = {
        name: F.transform(F.array(expr), lambda x: x)[0] for name, expr in first_column
    }
    return df.withColumns({**columns, **wrapped})
