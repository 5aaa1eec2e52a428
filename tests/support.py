"""Shared test helpers for building small tables, querying DuckDB and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ledgerfold.folders import Journal
from ledgerfold.plans.ready_made import Query, expand_sql, get_expected_sql
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.layouts import (
    TABLE_SCHEMAS,
    LINES_SCHEMA,
    REQUESTS_SCHEMA,
    get_extract_schema,
)

SCHEMAS = {f"bank_{table}": get_extract_schema(table) for table in TABLE_SCHEMAS}
SCHEMAS |= {"export_lines": LINES_SCHEMA, "feature_requests": REQUESTS_SCHEMA}

SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
PLAIN_SHUFFLE_CONF = SIXTEEN_PARTITIONS_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Stopped(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_bank(spark: SparkSession, **tables: Iterable[Sequence | dict]) -> Bank:
    """Build a Bank from the given rows using the extract schemas. Omitted tables are empty."""
    return Bank(
        lambda table: make_df(spark, get_extract_schema(table), tables.get(table, []))
    )


def replaced(bank: Bank, **tables: DataFrame) -> Bank:
    return Bank(lambda table: tables[table] if table in tables else bank.raw(table))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB statement, which may reference the library's SQL files as ``$name``."""
    return collect_sorted_rows(
        connect_duckdb(data_dir).sql(expand_sql(statement)).to_arrow_table()
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in a deterministic order, with timestamps in UTC."""
    return _sort_rows(
        zip(*(column.to_pylist() for column in _to_utc_table(result).columns))
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result equals the expected rows within floating-point tolerance, ignoring row order."""
    table = _to_utc_table(result)
    tolerances = [
        2e-7 if dtype == pa.float32() else 1e-9 for dtype in table.schema.types
    ]
    actual = collect_sorted_rows(table)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_equal, actual_row, expected_row, tolerances)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query: Query, data_dir: str
) -> None:
    """Assert that the result's schema and rows match the query's reference SQL run in DuckDB."""
    actual = _to_utc_table(result)
    expected = _to_utc_table(
        connect_duckdb(data_dir).sql(get_expected_sql(query)).to_arrow_table()
    )
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    assert_rows(actual, collect_sorted_rows(expected))


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_after(num_commits: int) -> Iterator[None]:
    """Allow ``num_commits`` commits, then simulate a crash between writing the next files and committing them."""
    remaining_commits = iter(range(num_commits))
    original_append = Journal.append

    def append_or_raise(journal: Journal, record: dict, after: dict) -> None:
        if next(remaining_commits, None) is None:
            raise Stopped
        original_append(journal, record, after)

    with patch.object(Journal, "append", append_or_raise), pytest.raises(Stopped):
        yield


def _equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-8)
    return actual == expected


def _to_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        _ARROW_TYPES["timestamp"] if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows, rounding floats in the sort key so that floating-point error doesn't affect the order."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                ()
                if value is None
                else (round(value, 4) if isinstance(value, float) else value,)
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
