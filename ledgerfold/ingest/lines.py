"""Validate a delivery represented as one row per raw line, from ``Delivery.lines`` or an archive."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnotnull, lit, size, when

from ledgerfold.functions.fields import is_blank, parse_field, split_fields
from ledgerfold.operators.relational import (
    get_latest_per_key,
    filter_not_null,
    with_columns_no_pushdown,
)
from ledgerfold.scratch import temporary_copy
from ledgerfold.sources.catalog import Database
from ledgerfold.sources.layouts import TABLE_SCHEMAS, id_column

QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = (
    "line_id",
    "table_name",
    "file_name",
    "line_no",
    "reason",
    "column_name",
    "line",
)

# Parse error reasons for non-empty fields, in order of precedence, mapped to the data types they apply to.
_PARSE_ERROR_TYPES = {
    "bad_number": ("int", "bigint", "double"),
    "bad_date": ("date", "timestamp"),
}


def parse_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse a table's lines into a ``fields`` array and one typed column per field, skipping headers and blank lines.

    ``is_complete`` indicates whether a line's field count matches the table schema.
    """
    parsed_columns = _values(table) | {
        "is_complete": size("fields") == len(TABLE_SCHEMAS[table])
    }
    return with_columns_no_pushdown(
        _split_data_lines(lines_df, [table]), parsed_columns
    )


def validate_lines(
    lines_df: DataFrame, tables: Iterable[str] = TABLE_SCHEMAS
) -> DataFrame:
    """Split the tables' lines into ``fields`` and add the ``reason`` and ``column_name`` of the first error, if any.

    The reasons, in the order they are checked, are field_count, missing_id, bad_number and bad_date.
    """
    error = coalesce(
        *(
            when(col("table_name") == table, _first_validation_error(table))
            for table in tables
        )
    )
    validated_df = with_columns_no_pushdown(
        _split_data_lines(lines_df, tables), {"fault": error}
    )
    return validated_df.withColumns(
        {"reason": get("fault", 0), "column_name": get("fault", 1)}
    ).drop("fault")


def load_and_quarantine_lines(
    lines_df: DataFrame, database: Database
) -> dict[str, int]:
    """Overwrite the source tables with valid lines and ``quarantine`` with invalid ones, and return the row counts.

    Lines are split, validated and partitioned by destination in one pass, so each table reads only its own partition.
    """
    is_invalid = isnotnull("reason")
    validated_df = validate_lines(lines_df).withColumns(
        {
            "destination": when(is_invalid, QUARANTINE).otherwise(col("table_name")),
            "line": when(is_invalid, col("line")),
            "fields": when(~is_invalid, col("fields")),
        }
    )
    with temporary_copy(validated_df, partition_by=["destination"]) as staged_df:
        projections = {
            table: [value.alias(name) for name, value in _values(table).items()]
            for table in TABLE_SCHEMAS
        }
        projections[QUARANTINE] = QUARANTINE_COLUMNS
        tables = {
            name: staged_df.filter(col("destination") == name).select(*columns)
            for name, columns in projections.items()
        }
        return database.overwrite(tables)


def get_latest_changes(lines_df: DataFrame, table: str) -> DataFrame:
    """Return a table's latest typed row per id, ignoring lines with the wrong field count or no valid id."""
    key = id_column(table)
    valid_df = filter_not_null(parse_lines(lines_df, table), key).filter("is_complete")
    return get_latest_per_key(valid_df, [key], ["line_id"]).select(
        *TABLE_SCHEMAS[table]
    )


def _split_data_lines(lines_df: DataFrame, tables: Iterable[str]) -> DataFrame:
    is_data = (
        col("table_name").isin(*tables) & (col("line_no") != 1) & ~is_blank("line")
    )
    return lines_df.filter(is_data).withColumn("fields", split_fields("line"))


def _first_validation_error(table: str) -> Column:
    raw_fields = _raw_field_columns(table)
    parsed_fields = _values(table)
    key = id_column(table)
    error = when(size("fields") != len(raw_fields), lit(["field_count", None]))
    error = error.when(raw_fields[key] == "", lit(["missing_id", key]))
    for reason, dtypes in _PARSE_ERROR_TYPES.items():
        for name in (
            name for name, dtype in TABLE_SCHEMAS[table].items() if dtype in dtypes
        ):
            error = error.when(
                (raw_fields[name] != "") & parsed_fields[name].isNull(),
                lit([reason, name]),
            )
    return error


def _values(table: str) -> dict[str, Column]:
    return {
        name: parse_field(text, TABLE_SCHEMAS[table][name])
        for name, text in _raw_field_columns(table).items()
    }


def _raw_field_columns(table: str) -> dict[str, Column]:
    return {
        name: get("fields", position)
        for position, name in enumerate(TABLE_SCHEMAS[table])
    }
