"""Batch and streaming readers for the bank's semicolon-delimited files.

A table's input is ``<table>.csv``, ``<table>_*.csv``, anything in the ``<table>`` subfolder, or the Spark-written
folders ``table_name=<table>/file_name=<name>``. A large file may be a folder of part files. Every file or part file
starts with a header. File names are naturally sorted into delivery order: ``loan_10`` comes after ``loan_2``.

Files are read as plain text and split by the same rules as archived lines. Spark's CSV reader would drop lines that
contain only control characters, and its schema inference would let a single malformed value change a column's type.
"""

import logging
import re
from collections.abc import Iterable
from contextlib import suppress
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    broadcast,
    col,
    get,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    transform,
    transform_values,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerfold.folders import FileEntry, Folder
from ledgerfold.functions.fields import is_blank, parse_field, split_fields
from ledgerfold.operators.relational import (
    empty_dataframe,
    union_all,
    with_columns_no_pushdown,
)
from ledgerfold.operators.running import running_sum, with_running_aggregates
from ledgerfold.scratch import materialize
from ledgerfold.sources.layouts import TABLE_SCHEMAS

log = logging.getLogger(__name__)

UNKNOWN_COLUMNS = "unknown_columns"

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a task.
_ROWS_PER_TASK = 1 << 33
_NUMBER_WIDTH = 20


class Delivery:
    """A folder of delimited files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def files(
        self, tables: Iterable[str] = TABLE_SCHEMAS
    ) -> dict[str, list[FileEntry]]:
        """List each table's files.

        Raises if Spark would skip any files as hidden, or if any table has no files. The error lists all of them.
        """
        files_by_table = {
            table: self.folder.matching(_file_pattern(table)) for table in tables
        }
        hidden_paths = [
            path for table in files_by_table for path in self._hidden_files(table)
        ]
        if hidden_paths:
            raise ValueError(
                f"Spark skips files whose names start with _ or a dot; rename {', '.join(hidden_paths)}"
            )
        missing_tables = [
            table for table, entries in files_by_table.items() if not entries
        ]
        if missing_tables:
            raise FileNotFoundError(
                f"{self.folder.path} has no files for: {', '.join(missing_tables)}"
            )
        return files_by_table

    def read(self, table: str, by_header: bool = False) -> DataFrame:
        """Parse each non-header, non-blank line into a typed row with its ``file_name`` and ``line_order``.

        Missing, empty and malformed fields become null, extra fields are dropped, and strings are never trimmed.
        Sorting by ``line_order`` restores the source order, even when a file is split across several tasks.

        Fields map to columns by position or, with ``by_header``, case-insensitively by each file's header.
        In that mode, fields with unrecognized names are collected as strings in the ``unknown_columns`` map.
        """
        self.files([table])
        lines_df = self._text(table)
        if not by_header:
            return parse_lines(lines_df, table, "line_order")

        def get_header_index(name: Column | str) -> Column:
            return array_position("header", name).cast("int") - 1

        unknown_names = array_except("header", lit(list(TABLE_SCHEMAS[table])))
        layouts_df = self.headers([table]).select(
            "file_path",
            array(*map(get_header_index, TABLE_SCHEMAS[table])).alias("positions"),
            map_from_arrays(
                unknown_names, transform(unknown_names, get_header_index)
            ).alias("unknown"),
        )
        extras = transform_values(
            "unknown", lambda _, index: parse_field(get("fields", index), "string")
        )
        # Small enough to broadcast: one row per file, like the file listing.
        df = lines_df.join(broadcast(layouts_df), "file_path")
        return parse_lines(
            df,
            table,
            extras.alias(UNKNOWN_COLUMNS),
            "line_order",
            positions=col("positions"),
        )

    def headers(self, tables: Iterable[str] = TABLE_SCHEMAS) -> DataFrame:
        """Return ``table_name``, ``file_name``, ``file_path`` and the lowercased ``header`` per file or part file."""
        headers_df = union_all(*map(self._text, self.files(tables))).filter("is_header")
        return headers_df.select(
            "table_name",
            "file_name",
            "file_path",
            split_fields(lower("line")).alias("header"),
        )

    def watch(self, table: str, **source_options) -> DataFrame:
        """Stream the lines of incoming files. Pass each micro-batch through ``mark_headers`` first."""
        for path in self._hidden_files(table):
            log.warning(
                "%s won't be read until its name starts with neither _ nor a dot", path
            )
        lines_df = self._scan(self._session.readStream.options(**source_options), table)
        return lines_df.withColumn("file_name", self._file_name(table))

    def lines(self, tables: Iterable[str] = TABLE_SCHEMAS) -> DataFrame:
        """Return every raw line of the tables' files, to be validated or applied as corrections.

        ``line_no`` is the 1-based line number within a file or part file; ``line_id`` spans the whole delivery.
        """
        materialized_df = materialize(union_all(*map(self._text, self.files(tables))))
        df = lines_df = materialized_df.withColumn("delivery", lit(self.folder.path))
        for output_col, partition_col in (
            ("line_id", "delivery"),
            ("line_no", "file_path"),
        ):
            aggs = {output_col: running_sum(lit(1))}
            df = with_running_aggregates(
                df,
                [partition_col],
                ["table_name", "line_order"],
                aggs,
                sample_from=lines_df,
            )
        return df.select("line_id", "table_name", "file_name", "line_no", "line")

    @cached_property
    def _session(self) -> SparkSession:
        """A session with the caller's config but one file split per task, so a header is always a task's first row."""
        session = self.spark.newSession()
        caller_conf = self.spark.conf.getAll
        for key, value in caller_conf.items() - session.conf.getAll.items():
            # Configs that can't be set at runtime are application-wide, so both sessions already share them.
            with suppress(AnalysisException):
                session.conf.set(key, value)
        session.conf.set(
            "spark.sql.files.openCostInBytes",
            session.conf.get("spark.sql.files.maxPartitionBytes"),
        )
        session.conf.unset("spark.sql.files.maxPartitionNum")
        return session

    def _text(self, table: str) -> DataFrame:
        lines_df = mark_headers(self._scan(self._session.read, table))
        # The union binds the result to the caller's session, while the scan keeps its own session's config.
        lines_df = empty_dataframe(self.spark, lines_df.schema).union(lines_df)
        joined_df = lines_df.join(broadcast(self._listing(table)), "file_path", "left")
        return joined_df.withColumn(
            "line_order", struct("file_number", "file_block_start", "serial")
        )

    def _listing(self, table: str) -> DataFrame:
        """Return one row per file with its name and sequence number in the delivery.

        This mirrors the file listing Spark already holds, and opens no files. The paths are known to be distinct,
        so the optimizer can eliminate a join that uses none of these columns.
        """
        files_df = self.spark.read.load(
            self._pattern(table), "binaryFile", recursiveFileLookup=True
        )
        padded_path = regexp_replace(
            self._relative_path(), "[0-9]+", "0" * _NUMBER_WIDTH + "$0"
        )
        sort_key = regexp_replace(padded_path, f"0*([0-9]{{{_NUMBER_WIDTH},}})", "$1")
        sorted_df = (
            files_df.select("_metadata.file_path")
            .coalesce(1)
            .sortWithinPartitions(sort_key, "file_path")
        )
        columns = {
            "file_name": self._file_name(table),
            "file_number": monotonically_increasing_id(),
        }
        return sorted_df.withColumns(columns).dropDuplicates(["file_path"])

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, table: str
    ) -> DataFrame:
        lines_df = reader.text(self._pattern(table), recursiveFileLookup=True)
        metadata_cols = (
            lit(table).alias("table_name"),
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        return lines_df.select(*metadata_cols, col("value").alias("line"))

    def _pattern(self, table: str) -> str:
        return (
            re.sub(r"[][{}*?\\]", r"\\\g<0>", self.folder.path)
            + "/"
            + _file_pattern(table)
        )

    def _relative_path(self) -> Column:
        return _percent_decode(
            regexp_extract("file_path", rf"\Q{self.folder.uri_path()}\E/(.*)", 1)
        )

    def _file_name(self, table: str) -> Column:
        path = self._relative_path()
        name = regexp_extract(
            path, f"^(?:{table}/|table_name={table}/(?:file_name=)?)?([^/]+)", 1
        )
        return when(path.startswith("table_name="), _percent_decode(name)).otherwise(
            name
        )

    def _hidden_files(self, table: str) -> list[str]:
        folders = (table, f"{table}/*", f"table_name={table}")
        patterns = (
            f"[_.]{table}.csv",
            f"[_.]{table}_*.csv",
            *(f"{folder}/[_.]*" for folder in folders),
        )
        entries = self.folder.matching("{" + ",".join(patterns) + "}")
        return [
            entry.path
            for entry in entries
            if not entry.path.endswith(("/_SUCCESS", ".crc"))
        ]


def mark_headers(lines_df: DataFrame) -> DataFrame:
    """Add ``serial`` and ``is_header`` columns. The input must come directly from a ``Delivery`` scan."""
    is_first_line = (col("file_block_start") == 0) & (
        col("serial") % _ROWS_PER_TASK == 0
    )
    return lines_df.withColumn("serial", monotonically_increasing_id()).withColumn(
        "is_header", is_first_line
    )


def parse_lines(
    df: DataFrame,
    table: str,
    *extra_cols: Column | str,
    positions: Column | None = None,
) -> DataFrame:
    """Parse non-header, non-blank lines into the table's columns, along with ``file_name`` and ``extra_cols``."""
    cols = [
        parse_field(
            get("fields", index if positions is None else positions[index]), data_type
        ).alias(name)
        for index, (name, data_type) in enumerate(TABLE_SCHEMAS[table].items())
    ]
    data_df = df.filter(~col("is_header") & ~is_blank("line"))
    return with_columns_no_pushdown(data_df, {"fields": split_fields("line")}).select(
        "file_name", *cols, *extra_cols
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs that plain URL decoding would turn into spaces."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _file_pattern(table: str) -> str:
    return f"{{{table}.csv,{table}_*.csv,{table}/[^_.]*,table_name={table}}}"
