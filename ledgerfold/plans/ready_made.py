"""Discovery of the built-in queries and their reference SQL.

Every package has a ``queries`` module whose functions take ``(spark, data_dir)``, where ``data_dir`` contains
the source tables as Parquet. Each function runs a job for the reporting calendar and returns the result. Any
tables it writes go to scratch space.

If a result can be expressed in SQL, ``sql/<query>.sql`` in the same package provides a DuckDB reference
implementation, written for clarity rather than performance. The tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "metrics",
    "store",
    "quality",
    "analytics",
    "network",
    "streaming",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"ledgerfold.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_expected_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None. The SQL reads views named after the Parquet files."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_sql(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_sql(statement: str) -> str:
    """Recursively replace each ``$name`` placeholder with the library's ``name.sql`` as a subquery."""
    template, subqueries = Template(statement), {}
    for name in template.get_identifiers():
        [path] = Path(__file__).parents[1].glob(f"*/sql/{name}.sql")
        subqueries[name] = "(\n" + expand_sql(path.read_text(encoding="utf-8")) + ")"
    return template.substitute(subqueries)
