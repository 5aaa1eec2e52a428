"""Parquet tables registered in the Spark session catalog."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerfold.folders import Folder, Journal
from ledgerfold.scratch import materialize, scratch_path
from ledgerfold.session import run_concurrently
from ledgerfold.sources.catalog_views import matches_schema, quoted

log = logging.getLogger(__name__)

_VERSIONS = "versions"


class Database:
    """A catalog database, created if it does not exist (at ``location``, if given).

    Spark's built-in overwrite drops a table before its replacement is fully written. This class instead writes tables
    to new folders, commits them atomically with one journal record, and then updates the catalog. Reading a table
    syncs its catalog entry with the journal, which completes an interrupted update and re-registers the tables
    in a non-persistent catalog.

    The catalog is updated one table at a time. Readers that bypass this class may therefore briefly see a mix of
    two versions, or find a table missing while its schema is changing.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        if not spark.catalog.databaseExists(quoted(name)):
            location_clause = " LOCATION :location" if location else ""
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}",
                {"location": location},
            )
        self.location = unquote(spark.catalog.getDatabase(quoted(name)).locationUri)
        self._journal = Journal(spark, f"{self.location}/journal")
        self._folder = Folder(spark, self.location)

    def table(self, table: str) -> DataFrame:
        """Return the current version of a table as a DataFrame."""
        self._refresh(table)
        return self.spark.table(quoted(self.name, table))

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Temporarily make this the current database, so that SQL can use unqualified table names."""
        self._refresh_all()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(quoted(self.name))
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def overwrite(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite the given tables in a single commit and return their row counts.

        Row counts come from the written Parquet footers, which avoids running each query twice.
        """
        version = self._folder.own_subfolder(f"{_VERSIONS}/")

        def write_table(table: str) -> int:
            return materialize(
                tables[table], f"{self.location}/{version}/{table}"
            ).count()

        row_counts = dict(
            zip(tables, run_concurrently(self.spark, write_table, tables))
        )
        new_entries = {
            table: {"folder": f"{version}/{table}", "schema": df.schema.jsonValue()}
            for table, df in tables.items()
        }
        current_entries = self._journal.latest()
        self._journal.append(current_entries | new_entries, after=current_entries)
        run_concurrently(
            self.spark,
            lambda table: self._point_catalog(table, **new_entries[table]),
            new_entries,
        )
        for table, row_count in row_counts.items():
            log.info("%s.%s now holds %d rows", self.name, table, row_count)
        return row_counts

    def table_folders(self) -> dict[str, str]:
        """Return the database-relative folder of each table written by ``overwrite``. Each write uses a new folder."""
        return {
            table: entry["folder"] for table, entry in self._journal.latest().items()
        }

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and interrupted runs. Active readers can use them until deleted."""
        referenced = {
            f"{self._folder.path}/{folder}" for folder in self.table_folders().values()
        }
        return [
            entry.path
            for entry in self._folder.matching(f"{_VERSIONS}/*/*")
            if entry.path not in referenced
        ]

    def reclaim(self) -> list[str]:
        """Delete the ``unused_folders`` written by this application and return those left by earlier runs."""
        self._refresh_all()
        return self._folder.reclaim(self.unused_folders())

    def _refresh_all(self) -> None:
        for table in self._journal.latest():
            self._refresh(table)

    def _refresh(self, table: str) -> None:
        """Sync a missing or stale catalog entry with the journal. Entries created outside this class are skipped."""
        entry = self._journal.latest().get(table)
        name = quoted(self.name, table)
        if not entry or (
            self.spark.catalog.tableExists(name)
            and self._listed_folder(name) in (entry["folder"], None)
        ):
            return
        self._point_catalog(table, **entry)

    def _point_catalog(self, table: str, folder: str, schema: dict) -> None:
        spark, name = self.spark, quoted(self.name, table)
        path = f"{self.location}/{folder}"
        table_schema = StructType.fromJson(schema)
        if spark.catalog.tableExists(name):
            if self._listed_folder(name) and matches_schema(spark, name, table_schema):
                spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
                spark.sql(f"COMMENT ON TABLE {name} IS :folder", {"folder": folder})
                return
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(
            name, path, "parquet", table_schema, description=folder
        )

    def _listed_folder(self, name: str) -> str | None:
        """Return the folder recorded in a catalog entry, or None if the entry was created outside this class."""
        description = self.spark.catalog.getTable(name).description or ""
        return description if description.startswith(f"{_VERSIONS}/") else None


def create_scratch_database(spark: SparkSession) -> Database:
    """Create a database in scratch space. A persistent metastore would still list it after its files are deleted."""
    return Database(
        spark, f"ledgerfold_{uuid.uuid4().hex}", scratch_path(spark, "database")
    )
