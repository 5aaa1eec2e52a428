"""Load a folder of delimited files into catalog tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    isnull,
    lit,
    map_concat,
    map_from_arrays,
    min_by,
    nullifzero,
    struct,
    unix_micros,
    when,
)

from ledgerfold.functions.totals import total
from ledgerfold.operators.relational import (
    get_latest_per_key,
    filter_not_null,
    union_all,
)
from ledgerfold.quality.profile import profile_columns
from ledgerfold.sources.catalog import Database
from ledgerfold.sources.delimited import UNKNOWN_COLUMNS, Delivery
from ledgerfold.sources.layouts import TABLE_SCHEMAS, id_column

log = logging.getLogger(__name__)

_FILE_COLUMN_KEYS = ["table_name", "file_name", "column_name"]


def ingest_files(
    spark: SparkSession,
    folder: str,
    database: str,
    *,
    newest_only: bool = False,
    by_header: bool = False
) -> dict[str, int]:
    """Overwrite the eight source tables of a database from their files, and return their row counts.

    Nothing is written unless every table has files, and the tables are replaced together. With
    ``newest_only``, rows with a null id are dropped and the rest are deduplicated by id, keeping the last line.

    Fields are mapped by position. With ``by_header``, they are mapped by the names in each file's header instead,
    and each row also keeps its ``file_name`` and its ``unknown_columns`` as strings.
    """
    delivery = Delivery(spark, folder)
    tables = {}
    for table in delivery.files():
        df = delivery.read(table, by_header)
        if newest_only:
            df = get_latest_per_key(
                filter_not_null(df, id_column(table)),
                [id_column(table)],
                ["line_order"],
            )
        tables[table] = (
            df.drop("line_order") if by_header else df.select(*TABLE_SCHEMAS[table])
        )
    return Database(spark, database).overwrite(tables)


def build_load_report(spark: SparkSession, database: str) -> DataFrame:
    """Return row, null and distinct counts for every column of the eight loaded tables."""
    db = Database(spark, database)
    tables = {
        table: db.table(table).select(*TABLE_SCHEMAS[table]) for table in TABLE_SCHEMAS
    }
    return profile_columns(tables).drop("blank_count", "max_length")


def compare_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each file's header with its table schema, returning one row per column found in either.

    ``field_no`` is the position in the header. ``status`` is 'same', 'moved', 'missing' (from the file) or 'extra'.
    """
    expected_columns = create_map(
        *(
            lit(part)
            for table in TABLE_SCHEMAS
            for part in (table, list(TABLE_SCHEMAS[table]))
        )
    )
    headers_by_file = (
        Delivery(spark, folder).headers().groupBy("table_name", "file_name")
    )
    columns_df = (
        headers_by_file.agg(min_by("header", "file_path").alias("header"))
        .withColumn("expected", expected_columns[col("table_name")])
        .withColumn("column_name", explode(array_union("header", "expected")))
    )
    actual_pos, expected_pos = (
        array_position(array_column, col("column_name"))
        for array_column in ("header", "expected")
    )
    status = (
        when(actual_pos == 0, "missing")
        .when(expected_pos == 0, "extra")
        .when(actual_pos != expected_pos, "moved")
        .otherwise("same")
    )
    return columns_df.select(
        *_FILE_COLUMN_KEYS,
        nullifzero(actual_pos).cast("int").alias("field_no"),
        status.alias("status")
    )


def warn_on_layout_mismatch(spark: SparkSession, folder: str) -> None:
    """Log a warning for each table with file headers that differ from its schema; positional loads may misread them."""
    mismatches_by_table = (
        compare_layouts(spark, folder)
        .filter(col("status") != "same")
        .groupBy("table_name")
    )
    first_mismatch = F.min(struct("file_name", "column_name", "status"))
    for table, file_count, example in sorted(
        mismatches_by_table.agg(count_distinct("file_name"), first_mismatch).collect()
    ):
        log.warning(
            "%d files of %s have another header than expected; in %s, %s is %s",
            file_count,
            table,
            *example
        )


def build_layout_report(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Extend ``compare_layouts`` with row, null and distinct counts, for files that were loaded by header."""
    db = Database(spark, database)
    unpivoted_df = union_all(
        *(_unpivot_columns(db.table(table), table) for table in TABLE_SCHEMAS)
    )
    value_counts_df = unpivoted_df.groupBy(*_FILE_COLUMN_KEYS, "value").count()
    stats_df = value_counts_df.groupBy(_FILE_COLUMN_KEYS).agg(
        F.sum("count").alias("row_count"),
        total("count", isnull("value")).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    return (
        compare_layouts(spark, folder)
        .join(stats_df, _FILE_COLUMN_KEYS, "left")
        .fillna(0, stats_df.columns[3:])
    )


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transaction files as typed rows with their file name, keeping malformed and duplicate rows."""
    return (
        Delivery(spark, folder)
        .read("trans")
        .drop("line_order")
        .withColumnRenamed("date", "trans_date")
    )


def _unpivot_columns(df: DataFrame, table: str) -> DataFrame:
    def to_canonical_string(name: str, dtype: str) -> Column:
        """Cast to strings that are equal only when the values are equal. Adding 0 normalizes negative zero."""
        value = (
            unix_micros(name)
            if dtype == "timestamp"
            else col(name) + 0 if dtype == "double" else col(name)
        )
        return value.cast("string")

    schema = TABLE_SCHEMAS[table]
    known_columns = map_from_arrays(
        lit(list(schema)), array(*map(to_canonical_string, schema, schema.values()))
    )
    exploded_columns = explode(map_concat(known_columns, UNKNOWN_COLUMNS)).alias(
        "column_name", "value"
    )
    return df.select(lit(table).alias("table_name"), "file_name", exploded_columns)
