"""Catalog views that expose a stored table's current rows to plain SQL, excluding superseded rows."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quoted(*names: str) -> str:
    """Quote a database, table or column identifier so that keywords such as ``order`` are safe in SQL."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def matches_schema(spark: SparkSession, table: str, schema: StructType) -> bool:
    """Return whether a catalog table's column names, types and order exactly match ``schema``."""
    return spark.table(table).dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]


class FolderView:
    """A view over selected ``write=<id>/<column>=<label>`` folders under a path.

    The folders are registered as partitions of an external table ``<name>_files``. The view filters on the current
    partitions, so readers see each change atomically.
    """

    def __init__(
        self, spark: SparkSession, database: str, name: str, path: str, column: str
    ):
        self._spark = spark
        self._path = path
        self._column = column
        self._view = quoted(database, name)
        self._files = quoted(database, f"{name}_files")

    def point_at(
        self,
        folders: Iterable[str],
        schema: StructType,
        aggregates: dict[str, str],
        expired: Iterable[str] = (),
    ) -> None:
        """Create or update the view to read from ``folders``.

        If ``aggregates`` maps any columns to SQL expressions, rows are grouped by the remaining columns. Superseded
        folders stay registered as partitions until they are ``expired``, since running queries may still read them.
        """
        spark, current = self._spark, set(folders)
        self._declare_files(schema)
        registered = {
            partition
            for (partition,) in spark.sql(f"SHOW PARTITIONS {self._files}").collect()
        }
        if current - registered:
            spark.sql(
                f"ALTER TABLE {self._files} ADD {' '.join(map(self._partition, current - registered))}"
            )

        select_list = ", ".join(
            f"{aggregates.get(name, quoted(name))} AS {quoted(name)}"
            for name in schema.names
        )
        command = "ALTER" if spark.catalog.tableExists(self._view) else "CREATE"
        source_sql = f"{self._files} WHERE {self._is_among(current)}{' GROUP BY ALL' if aggregates else ''}"
        spark.sql(
            f"{command} VIEW {self._view} AS SELECT {select_list} FROM {source_sql}"
        )
        if partitions_to_drop := registered.intersection(expired):
            spark.sql(
                f"ALTER TABLE {self._files} DROP {', '.join(map(self._partition, partitions_to_drop))}"
            )

    def _declare_files(self, schema: StructType) -> None:
        """Create the backing table, or recreate it if its schema has changed.

        The table is external, so dropping it or its partitions does not delete any files.
        """
        spark = self._spark
        table_schema = StructType(
            [field for field in schema if field.name != self._column]
        ).add("write", "string")
        table_schema.add(
            self._column,
            schema[self._column].dataType if self._column in schema.names else "string",
        )
        if spark.catalog.tableExists(self._files):
            if matches_schema(spark, self._files, table_schema):
                return
            spark.sql(f"DROP TABLE {self._files}")
        storage_clause = f"USING parquet PARTITIONED BY (write, {quoted(self._column)}) LOCATION :path"
        spark.sql(
            f"CREATE TABLE {self._files} ({table_schema.toDDL()}) {storage_clause}",
            {"path": self._path},
        )

    def _partition(self, folder: str) -> str:
        write_id, label = _values(folder)
        return f"PARTITION (write = '{write_id}', {quoted(self._column)} = '{label}')"

    def _is_among(self, folders: set[str]) -> str:
        labels = defaultdict(list)
        for write_id, label in map(_values, sorted(folders)):
            labels[write_id].append(f"'{label}'")
        column = f"CAST({quoted(self._column)} AS STRING)"
        filters = [
            f"write = '{write_id}' AND {column} IN ({', '.join(values)})"
            for write_id, values in labels.items()
        ]
        return " OR ".join(filters) or "false"


def _values(folder: str) -> list[str]:
    return [segment.partition("=")[2] for segment in folder.split("/")]
