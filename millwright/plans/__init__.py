"""Predefined queries over a data folder.

Each takes ``(spark, data_folder)`` and returns a DataFrame. Queries that wrap a job write to a
scratch folder and return the job's output; call the job directly to persist that output.

Where a result can be expressed exactly in SQL, ``sql/<name>.sql`` defines it in DuckDB's dialect.
"""

import re
from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load a SQL definition, recursively expanding ``${other}`` references into subqueries."""
    sql = files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
