"""Feature store for a single database: registry, snapshot history and serving tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.folders import Folder
from ledgerfold.metrics.build import METRIC_TABLES, backfill, get_snapshot_table
from ledgerfold.metrics.rules import HISTORICAL_RULES, MetricRules
from ledgerfold.sources.adhoc import run_statement
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.catalog import Database
from ledgerfold.sources.stored import StoredTable
from ledgerfold.store.declarations import Declarations, Source
from ledgerfold.store.definitions import BANK_SERVICE
from ledgerfold.store.registry import Registry
from ledgerfold.store.retrieval import REQUEST_TIME, get_service_features
from ledgerfold.store.serving import DateOrDatetime, ServingTables
from ledgerfold.store.views import FeatureService


class FeatureStore:
    """Entry point for consumers of a feature service or a single view, using its most recently applied definition.

    Views on metric tables read the database's single-date tables by default. With ``from_history``, they read the
    snapshots written by ``backfill``. In SQL, snapshots are ``<table>_history`` and serving tables ``<view>_serving``.

    The registry and serving tables are shared by all users of the database. Pass a ``private`` folder to store them
    there instead and test declarations in isolation.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str = BANK_SERVICE.name,
        from_history: bool = False,
        private: str | None = None,
    ):
        self.spark = spark
        self.database = Database(spark, database)
        self.name = name
        self.from_history = from_history
        self.history_folder = f"{self.database.location}/history"
        self._folder = private or self.database.location
        self.registry = Registry(spark, f"{self._folder}/registry")

    @property
    def service(self) -> FeatureService:
        """The registered service definition. Raises ``ValueError`` if none has been applied."""
        return self.registry.service(self.name)

    @property
    def serving(self) -> ServingTables:
        """The serving tables for the registered service."""
        return ServingTables(self.spark, f"{self._folder}/serving", self.service)

    def sources(self) -> dict[str, DataFrame]:
        """Return each view's source DataFrame, keyed by source name."""
        return {
            view.source: self._read(self.registry.source(view.source))
            for view in self.service.views
        }

    def apply(
        self, declarations: Declarations = Declarations.of(BANK_SERVICE)
    ) -> list[str]:
        """Validate the views against their sources, register the declarations, and return the names that changed."""
        return self.registry.apply(declarations, self._read)

    def backfill(
        self,
        dates: Sequence[date],
        recompute: bool = False,
        *,
        bank: Bank | None = None,
        names: Sequence[str] = METRIC_TABLES,
        rules: MetricRules = HISTORICAL_RULES,
    ) -> None:
        """Backfill metric table snapshots into the history, reading the database's source tables by default."""
        bank = bank or Bank(self.database.table)
        backfill(
            self.spark,
            bank,
            self.history_folder,
            dates,
            names,
            rules=rules,
            recompute=recompute,
        )
        self._expose_new_tables()

    def historical_features(
        self,
        requests: DataFrame,
        request_time: str = REQUEST_TIME,
        full_names: bool = False,
    ) -> DataFrame:
        """Join point-in-time features to each request. With ``full_names``, columns are named ``view__feature``."""
        return get_service_features(
            requests, self.service, self.sources(), request_time, full_names
        )

    def publish(self, start: DateOrDatetime | None, end: DateOrDatetime) -> None:
        """Overwrite the serving tables with each entity's latest row in the time range."""
        self.serving.publish(self.sources(), start, end)
        self._expose_new_tables()

    def catch_up(self, end: DateOrDatetime) -> None:
        """Incrementally update the serving tables through ``end``, processing only rows since their last run."""
        self.serving.catch_up(self.sources(), end)
        self._expose_new_tables()

    def sql(self, statement: str, settings_file: str | None = None) -> DataFrame:
        """Run a SQL statement that references source, metric, history and serving tables by unqualified name.

        The catalog is refreshed first, in case it did not persist beyond the session that changed the tables.
        """
        for name, table in self.stored_tables().items():
            table.expose_as(self.database.name, name)
        with self.database.in_use():
            return run_statement(self.spark, statement, settings_file=settings_file)

    def stored_tables(self) -> dict[str, StoredTable]:
        """Return the history tables and shared serving tables, keyed by SQL table name."""
        tables = {}
        for entry in Folder(self.spark, self.database.location).matching(
            "{history,serving}/*"
        ):
            table_type, name = entry.path.split("/")[-2:]
            tables[f"{name}_{table_type}"] = StoredTable(self.spark, entry.path)
        return {name: table for name, table in tables.items() if table.exists()}

    def unused_folders(self) -> list[str]:
        """Return the folders no longer referenced by any catalog, history or serving table."""
        tables = [self.database, *self.stored_tables().values()]
        return [folder for table in tables for folder in table.unused_folders()]

    def _read(self, source: Source) -> DataFrame:
        if (
            self.from_history
            and source == Source(source.name)
            and source.name in METRIC_TABLES
        ):
            return get_snapshot_table(
                self.spark, self.history_folder, source.name
            ).read()
        return source.read(self.spark, self.database)

    def _expose_new_tables(self) -> None:
        for name, table in self.stored_tables().items():
            if not table.is_exposed():
                table.expose_as(self.database.name, name)
