"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\0",
    "?!",
    "Ünï çödé 漢字 🙂 ▁",
    "a" * 700,
    "ab " * 300,
]


def random_text(seed: object, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate random words. Texts from different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame with three partitions from tuples."""
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def write_data_folder(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples."""
    arrow_table = pq.read_table(f"{data_folder}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their first value, nulls last, breaking ties by ``repr``."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row)))
