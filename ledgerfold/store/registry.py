"""Registry of validated and applied declarations. Consumers only see what is registered here."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.folders import Journal
from ledgerfold.store.declarations import Declarations, Source
from ledgerfold.store.views import Entity, FeatureService, FeatureView


class Registry:
    """Registered sources, views and services, stored as JSON in a folder with full version history."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def apply(
        self, declarations: Declarations, read_source: Callable[[Source], DataFrame]
    ) -> list[str]:
        """Validate the views against their sources, register the declarations, and return the names that changed.

        Previously registered views are revalidated if their source is redeclared. Nothing is written if any view
        fails validation or if no declaration has changed.
        """
        current_state = self._journal.latest()
        declared = {
            "sources": {
                source.name: _source_to_json(source) for source in declarations.sources
            },
            "views": {view.name: _view_to_json(view) for view in declarations.views},
            "services": {
                service.name: [view.name for view in service.views]
                for service in declarations.services
            },
        }
        merged_state = {
            section: current_state.get(section, {}) | entries
            for section, entries in declared.items()
        }
        unknown_views = {
            view for views in declared["services"].values() for view in views
        } - merged_state["views"].keys()
        if unknown_views:
            raise ValueError(
                f"A service lists the undeclared view {', '.join(sorted(unknown_views))}"
            )
        read_source = cache(read_source)
        for view in map(_view_from_json, merged_state["views"].values()):
            if view.name in declared["views"] or view.source in declared["sources"]:
                view.check(read_source(_resolve_source(merged_state, view.source)))

        changed_names = [
            name
            for section, entries in declared.items()
            for name, entry in entries.items()
            if current_state.get(section, {}).get(name) != entry
        ]
        if changed_names:
            self._journal.append(merged_state, after=current_state)
        return changed_names

    def views(self) -> dict[str, FeatureView]:
        """Return the registered views, keyed by name."""
        return {
            name: _view_from_json(entry)
            for name, entry in self._journal.latest().get("views", {}).items()
        }

    def services(self) -> dict[str, list[str]]:
        """Return the view names of each registered service."""
        return dict(self._journal.latest().get("services", {}))

    def service(self, name: str) -> FeatureService:
        """Return the named service with its latest view definitions, falling back to a single view of that name."""
        views = self.views()
        view_names = ({view: [view] for view in views} | self.services()).get(name)
        if view_names is None:
            raise ValueError(f"No service or view {name} has been applied")
        return FeatureService(name, tuple(views[view] for view in view_names))

    def source(self, name: str) -> Source:
        """Resolve a source name to its definition."""
        return _resolve_source(self._journal.latest(), name)


def _resolve_source(state: dict, name: str) -> Source:
    return Source(**state.get("sources", {}).get(name, {"name": name}))


def _source_to_json(source: Source) -> dict:
    return asdict(source) | {"day_columns": list(source.day_columns)}


def _view_to_json(view: FeatureView) -> dict:
    # Serialize features as a list so that reordering them counts as a change to the view.
    features = [[name, dtype] for name, dtype in view.features.items()]
    return asdict(view) | {"features": features, "ttl": view.ttl.total_seconds()}


def _view_from_json(entry: dict) -> FeatureView:
    parsed_fields = {
        "entity": Entity(**entry["entity"]),
        "features": dict(entry["features"]),
        "ttl": timedelta(seconds=entry["ttl"]),
    }
    return FeatureView(**(entry | parsed_fields))
