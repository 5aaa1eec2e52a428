"""User-declared entities, sources, feature views and services. See the ``examples`` folder for the file format."""

import tomllib
from dataclasses import dataclass, replace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.dates import as_day
from ledgerfold.sources.catalog import Database
from ledgerfold.store.views import Entity, FeatureService, FeatureView


@dataclass(frozen=True)
class Source:
    """A data source for feature views: a Parquet ``path`` or a ``table``, which defaults to the source's name.

    ``day_columns`` contain yyMMdd strings and are parsed as dates on read.
    """

    name: str
    path: str | None = None
    table: str | None = None
    day_columns: tuple[str, ...] = ()

    def __post_init__(self):
        if self.path and self.table:
            raise ValueError(f"Source {self.name} has both a path and a table")
        object.__setattr__(self, "day_columns", tuple(self.day_columns))

    def read(self, spark: SparkSession, database: Database | None = None) -> DataFrame:
        """Read the source. If no database is given, the table is resolved in the session catalog."""
        df = (
            spark.read.parquet(self.path)
            if self.path
            else (database or spark).table(self.table or self.name)
        )
        return df.withColumns(
            {name: as_day(df, name) for name in self.day_columns if name in df.columns}
        )


@dataclass(frozen=True)
class Declarations:
    """Feature views with their services and sources. An undeclared source defaults to the table of the same name."""

    views: tuple[FeatureView, ...]
    services: tuple[FeatureService, ...] = ()
    sources: tuple[Source, ...] = ()

    @classmethod
    def of(cls, service: FeatureService) -> "Declarations":
        """Create declarations from a single feature service and its views."""
        return cls(service.views, (service,))

    def edited(self, view_name: str, **changes) -> "Declarations":
        """Return a copy with the given attributes of the named view updated."""
        updated_view = replace(
            FeatureService("declared", self.views).view(view_name), **changes
        )

        def replace_view(views: tuple[FeatureView, ...]) -> tuple[FeatureView, ...]:
            return tuple(
                updated_view if view.name == view_name else view for view in views
            )

        services = tuple(
            replace(service, views=replace_view(service.views))
            for service in self.services
        )
        return replace(self, views=replace_view(self.views), services=services)


def read_declarations(file: str | Path, base_folder: str | None = None) -> Declarations:
    """Load declarations from a TOML file.

    Relative source paths are resolved against ``base_folder``, which defaults to the file's parent folder.
    """
    config = tomllib.loads(Path(file).read_text(encoding="utf-8"))
    base_folder = base_folder or str(Path(file).resolve().parent)

    def pop_section(name: str) -> list[tuple[str, dict]]:
        return list(config.pop(name, {}).items())

    try:
        entities = {
            name: Entity(name, **entry) for name, entry in pop_section("entities")
        }
        sources = [
            _parse_source(base_folder, name, **entry)
            for name, entry in pop_section("sources")
        ]
        views = {
            name: _view(entities, name, **entry) for name, entry in pop_section("views")
        }
        services = [
            _parse_service(views, name, **entry)
            for name, entry in pop_section("services")
        ]
    except KeyError as missing_key:
        raise ValueError(f"{file} uses {missing_key} without declaring it") from None
    except TypeError as error:
        raise ValueError(f"{file} has a missing or unknown setting: {error}") from None
    if config:
        raise ValueError(f"{file} has the unknown section {', '.join(config)}")
    return Declarations(tuple(views.values()), tuple(services), tuple(sources))


def _parse_source(
    base_folder: str, name: str, path: str | None = None, **kwargs
) -> Source:
    is_relative = path and not path.startswith("/") and ":" not in path
    return Source(name, f"{base_folder}/{path}" if is_relative else path, **kwargs)


def _view(
    entities: dict[str, Entity], name: str, entity: str, ttl_days: float, **kwargs
) -> FeatureView:
    return FeatureView(name, entities[entity], ttl=timedelta(ttl_days), **kwargs)


def _parse_service(
    views_by_name: dict[str, FeatureView], name: str, views: list[str]
) -> FeatureService:
    return FeatureService(name, tuple(views_by_name[view_name] for view_name in views))
