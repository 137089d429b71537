"""Helpers for comparing Spark results with DuckDB's, or with each other, ignoring row order."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millwright.plans import load_sql_definition


def run_sql(sql: str, data_folder: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_folder``."""
    connection = duckdb.connect()
    for table in Path(data_folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def run_reference_sql(name: str, data_folder: str) -> pa.Table:
    """Run the library's reference SQL definition of ``name`` in DuckDB."""
    return run_sql(load_sql_definition(name), data_folder)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, allowing for floating-point summation error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            assert (
                actual.select(exact_cols).to_pylist()
                == expected.select(exact_cols).to_pylist()
            )
    for name in float_cols:
        assert pc.is_null(actual[name]).equals(
            pc.is_null(expected[name])
        ), f"nulls in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def read_pandas(data_folder: str, table: str) -> pd.DataFrame:
    """Read a table into pandas, replacing infinities with NaN so they count as missing."""
    return pd.read_parquet(f"{data_folder}/{table}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC over all positive-negative pairs, or return NaN if a class is absent."""
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2 if differences.size else np.nan


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
