"""Feature views and services: the schema contract for consumers, independent of other metric table columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerfold.functions.dates import TIME_TYPES, as_instant, utc_day, in_any_range

FEATURE_TIMESTAMP = "feature_timestamp"
TIE_BREAKER = "_tie_breaker"

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGRAL_TYPES, "float", "double", "decimal")
# Maps each supported feature type to the source types that may be cast to it.
_COMPATIBLE_SOURCE_TYPES = {
    "int": _INTEGRAL_TYPES,
    "bigint": _INTEGRAL_TYPES,
    "float": _NUMERIC_TYPES,
    "double": _NUMERIC_TYPES,
    "boolean": ("boolean",),
    "string": ("string",),
}


@dataclass(frozen=True)
class Entity:
    """A feature store entity, identified by a 64-bit integer join key."""

    name: str
    key: str
    description: str = ""


@dataclass(frozen=True)
class FeatureView:
    """A set of named, typed features for an entity, backed by the table ``source``.

    A row is valid from ``event_time`` for at most ``ttl``. Ties on event time are resolved by the highest
    ``tie_breaker``, then by the greatest feature values. Views marked ``online`` are published to the serving
    tables.
    """

    name: str
    entity: Entity
    source: str
    features: Mapping[str, str]
    ttl: timedelta
    event_time: str = "feature_date"
    online: bool = True
    tags: Mapping[str, str] = field(default_factory=dict)
    tie_breaker: str | None = None

    def __post_init__(self):
        if self.ttl < timedelta(0):
            raise ValueError(f"View {self.name} has a negative time-to-live")
        for feature, dtype in self.features.items():
            if dtype not in _COMPATIBLE_SOURCE_TYPES:
                raise ValueError(
                    f"View {self.name} declares {feature} with the unsupported type {dtype}"
                )

    @property
    def key(self) -> str:
        """The join key column of the view's entity."""
        return self.entity.key

    def check(self, source_df: DataFrame) -> None:
        """Validate the source schema, raising a ValueError that lists every missing or incompatible column."""
        actual_types = {name: dtype.split("(")[0] for name, dtype in source_df.dtypes}
        required = {self.key: _INTEGRAL_TYPES, self.event_time: TIME_TYPES}
        required |= {
            feature: _COMPATIBLE_SOURCE_TYPES[dtype]
            for feature, dtype in self.features.items()
        }
        required = (
            {self.tie_breaker: (*_NUMERIC_TYPES, *TIME_TYPES, "string")}
            if self.tie_breaker
            else {}
        ) | required
        invalid_columns = [
            name
            for name, allowed in required.items()
            if actual_types.get(name) not in allowed
        ]
        if invalid_columns:
            errors = ", ".join(
                f"{name} is {actual_types.get(name, 'missing')}"
                for name in invalid_columns
            )
            raise ValueError(
                f"View {self.name} doesn't fit its source {self.source}: {errors}"
            )

    def conform(self, source_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the key, ``extra_columns``, ``feature_timestamp``, and the features cast to their declared types."""
        self.check(source_df)
        return source_df.select(
            col(self.key).cast("bigint"),
            *extra_columns,
            self.stamp(source_df).alias(FEATURE_TIMESTAMP),
            *(col(feature).cast(dtype) for feature, dtype in self.features.items()),
        )

    def ranked(self, source_df: DataFrame) -> DataFrame:
        """Return conformed rows whose non-key columns form a sort key; an entity's greatest row is its latest.

        The tie breaker, if any, is included as ``TIE_BREAKER`` and should be dropped by the caller.
        """
        if not self.tie_breaker:
            return self.conform(source_df)
        conformed_df = self.conform(
            source_df.withColumn(TIE_BREAKER, col(self.tie_breaker)), TIE_BREAKER
        )
        return conformed_df.select(
            self.key, FEATURE_TIMESTAMP, TIE_BREAKER, *self.features
        )

    def stamp(self, source_df: DataFrame) -> Column:
        """Return the event time as a timestamp column, treating dates as midnight UTC."""
        return as_instant(source_df, self.event_time)

    def is_daily(self, source_df: DataFrame) -> bool:
        """Return whether the source's event time is a date column."""
        return dict(source_df.dtypes)[self.event_time] == "date"

    def stamped_between(
        self, source_df: DataFrame, start: Column | None, end: Column
    ) -> DataFrame:
        """Filter to event times between the timestamps ``start`` (unbounded if None) and ``end``, inclusive."""
        return self.stamped_within(source_df, [(start, end)])

    def stamped_within(
        self, source_df: DataFrame, time_ranges: Sequence[tuple[Column | None, Column]]
    ) -> DataFrame:
        """Filter to event times within any of the inclusive ``(start, end)`` ranges."""
        self.check(source_df)
        filtered_df = source_df.filter(in_any_range(self.stamp(source_df), time_ranges))
        if not self.is_daily(source_df):
            return filtered_df
        # Repeat the filter on the stored column to enable partition pruning and row group skipping.
        date_ranges = [
            (None if start is None else utc_day(start), utc_day(end))
            for start, end in time_ranges
        ]
        return filtered_df.filter(in_any_range(col(self.event_time), date_ranges))

    def only(self, *features: str) -> "FeatureView":
        """Return a copy of the view with only the given features."""
        unknown = [feature for feature in features if feature not in self.features]
        if unknown:
            raise ValueError(f"View {self.name} has no feature {', '.join(unknown)}")
        return replace(
            self, features={feature: self.features[feature] for feature in features}
        )

    def extended(self, **features: str) -> "FeatureView":
        """Return a copy of the view with additional features, given as ``name=type``."""
        duplicates = [feature for feature in features if feature in self.features]
        if duplicates:
            raise ValueError(f"View {self.name} already has {', '.join(duplicates)}")
        return replace(self, features={**self.features, **features})


@dataclass(frozen=True)
class FeatureService:
    """A group of feature views that a consumer retrieves together."""

    name: str
    views: tuple[FeatureView, ...]

    def __post_init__(self):
        if len({view.name for view in self.views}) < len(self.views):
            raise ValueError(f"Service {self.name} lists a view twice")

    def view(self, name: str) -> FeatureView:
        """Return the view with the given name."""
        for view in self.views:
            if view.name == name:
                return view
        raise ValueError(f"Service {self.name} has no view {name}")

    def only(self, features: Iterable[tuple[str, str]]) -> "FeatureService":
        """Return a copy of the service with only the given (view name, feature name) pairs."""
        features_by_view: dict[str, list[str]] = {}
        for view, feature in features:
            features_by_view.setdefault(view, []).append(feature)
        return replace(
            self,
            views=tuple(
                self.view(view).only(*names) for view, names in features_by_view.items()
            ),
        )

    def renamed_on_clash(
        self, view: FeatureView, reserved: Iterable[str]
    ) -> dict[str, str]:
        """Map each feature name that collides with ``reserved`` or another view to ``<view>__<feature>``."""
        other_features = {
            feature
            for other in self.views
            if other.name != view.name
            for feature in other.features
        }
        return {
            name: f"{view.name}__{name}"
            for name in other_features.union(reserved).intersection(view.features)
        }
