"""Serving tables: each entity's latest features, ready for batch scoring or a bulk load into a key-value store."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, stack

from ledgerfold.functions.dates import to_utc_datetime
from ledgerfold.operators.relational import (
    get_latest_per_key,
    lookup_join,
    filter_not_null,
    union_all,
)
from ledgerfold.session import run_concurrently
from ledgerfold.sources.stored import StoredTable, by_hash
from ledgerfold.store.retrieval import require_columns
from ledgerfold.store.views import (
    FEATURE_TIMESTAMP,
    TIE_BREAKER,
    FeatureService,
    FeatureView,
)

# Dates are interpreted as midnight, and naive datetimes as UTC.
DateOrDatetime = date | datetime


def get_latest_rows(
    view: FeatureView,
    source: DataFrame,
    start: DateOrDatetime | None,
    end: DateOrDatetime,
) -> DataFrame:
    """Return each entity's latest row between ``start`` and ``end`` inclusive, cast to the view's types."""
    if start and to_utc_datetime(start) > to_utc_datetime(end):
        raise ValueError(f"The range starts at {start}, after its end {end}")
    in_range_df = view.stamped_between(
        source,
        lit(to_utc_datetime(start)) if start else None,
        lit(to_utc_datetime(end)),
    )
    ranked_df = filter_not_null(view.ranked(in_range_df), view.key)
    return get_latest_per_key(ranked_df, [view.key], ranked_df.columns[1:]).drop(
        TIE_BREAKER
    )


def key_values(view: FeatureView, df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one row per entity and feature, with typed value columns and any ``passthrough_cols``."""
    null_int = lit(None).cast("bigint")
    null_float = lit(None).cast("float")
    stack_args = []
    for name, dtype in view.features.items():
        if dtype not in ("int", "bigint", "float"):
            raise ValueError(
                f"The key-value table holds integers and floats only, and {name} is a {dtype}"
            )
        value_cols = (
            (null_int, col(name))
            if dtype == "float"
            else (col(name).cast("bigint"), null_float)
        )
        stack_args += [lit(name), FEATURE_TIMESTAMP, *value_cols]
    return df.select(
        lit(view.name).alias("view_name"),
        col(view.key).alias("entity_id"),
        stack(lit(len(view.features)), *stack_args).alias(
            "feature", FEATURE_TIMESTAMP, "int_value", "float_value"
        ),
        *passthrough_cols,
    )


class ServingTables:
    """A feature service's serving tables, stored under one folder. An interrupted write leaves its table unchanged.

    The publishing methods take ``sources``, a mapping of source names to DataFrames. New tables are created with
    ``buckets`` hash partitions, one per core by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        service: FeatureService,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.service = service
        self.buckets = buckets
        self.views = [view for view in service.views if view.online]

    def table(self, view_name: str) -> StoredTable:
        """Return a view's serving table: one row per entity, with the end date of the run that wrote it in ``run_end``."""
        view = self.service.view(view_name)
        if not view.online:
            raise ValueError(f"View {view_name} isn't served")
        return StoredTable(
            self.spark,
            f"{self.folder}/{view_name}",
            by_hash(self.spark, view.key, self.buckets),
        )

    def publish(
        self,
        sources: Mapping[str, DataFrame],
        start: DateOrDatetime | None,
        end: DateOrDatetime,
    ) -> None:
        """Overwrite each view's table with the latest row per entity in the time range."""

        def publish_view(view: FeatureView) -> None:
            latest_df = _get_rows_to_publish(view, sources[view.source], start, end)
            self.table(view.name).overwrite(
                latest_df, taken_through=to_utc_datetime(end).isoformat()
            )

        run_concurrently(self.spark, publish_view, self.views)

    def publish_key_values(
        self,
        sources: Mapping[str, DataFrame],
        start: DateOrDatetime | None,
        end: DateOrDatetime,
    ) -> DataFrame:
        """Overwrite the combined key-value table with the latest features in the time range, and return its rows."""
        view_dfs = [
            key_values(view, get_latest_rows(view, sources[view.source], start, end))
            for view in self.views
        ]
        table = StoredTable(self.spark, f"{self.folder}/key_values")
        table.overwrite(union_all(*view_dfs))
        return table.read()

    def catch_up(self, sources: Mapping[str, DataFrame], end: DateOrDatetime) -> None:
        """Upsert rows newer than each table's high watermark, up to and including ``end``.

        ``end`` is committed with the rows as the new watermark. A run that ends at or before the watermark is a
        no-op, so replaying it cannot overwrite a newer row with an older one.
        """

        def upsert_view(view: FeatureView) -> None:
            watermark = self.taken_through(view.name)
            if watermark and watermark >= to_utc_datetime(end):
                return
            start = watermark + timedelta(microseconds=1) if watermark else None
            self.table(view.name).merge(
                _get_rows_to_publish(view, sources[view.source], start, end),
                [view.key],
                lambda df: get_latest_per_key(df, [view.key], [FEATURE_TIMESTAMP]),
                taken_through=to_utc_datetime(end).isoformat(),
            )

        run_concurrently(self.spark, upsert_view, self.views)

    def taken_through(self, view_name: str) -> datetime | None:
        """Return the high watermark of a view's table: the ``end`` of its last completed run, if any."""
        watermark = self.table(view_name).progress().get("taken_through")
        return datetime.fromisoformat(watermark) if watermark else None

    def lookup(
        self, entities: DataFrame, features: Iterable[tuple[str, str]]
    ) -> DataFrame:
        """Join the requested features, given as (view, feature) name pairs, to an entity batch of any size.

        Each view also adds an ``<entity>_found`` flag to distinguish a missing entity from a null feature value.
        """
        selected_service = self.service.only(features)
        require_columns(entities, [view.key for view in selected_service.views])
        joined_df = entities
        flag_cols = []
        feature_cols = []
        for view in selected_service.views:
            flag = f"{view.entity.name}_found"
            flag_cols.append(
                f"{view.name}__{flag}" if flag in joined_df.columns else flag
            )
            serving_df = self.table(view.name).read().select(view.key, *view.features)
            serving_df = serving_df.withColumnsRenamed(
                selected_service.renamed_on_clash(view, entities.columns)
            )
            feature_cols += serving_df.columns[1:]
            joined_df = lookup_join(
                joined_df, serving_df.withColumn(flag_cols[-1], lit(True)), view.key
            )
        return joined_df.select(
            *entities.columns,
            *(isnotnull(flag).alias(flag) for flag in flag_cols),
            *feature_cols,
        )


def _get_rows_to_publish(
    view: FeatureView,
    source: DataFrame,
    start: DateOrDatetime | None,
    end: DateOrDatetime,
) -> DataFrame:
    return get_latest_rows(view, source, start, end).withColumn(
        "run_end", lit(to_utc_datetime(end).date())
    )
