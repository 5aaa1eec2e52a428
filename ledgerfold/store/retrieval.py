"""Point-in-time retrieval: join each request to the feature values available at its timestamp."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ledgerfold.operators.as_of import AsOfRequests
from ledgerfold.sources.catalog_views import quoted
from ledgerfold.store.views import (
    FEATURE_TIMESTAMP,
    TIE_BREAKER,
    FeatureService,
    FeatureView,
)

REQUEST_TIME = "event_timestamp"


def get_view_features(
    requests: DataFrame,
    view: FeatureView,
    source: DataFrame,
    request_time: str = REQUEST_TIME,
) -> DataFrame:
    """Add ``feature_timestamp`` and one view's features to each request, all null if no row matches within the TTL."""
    require_columns(requests, [view.key, request_time])
    return _join_view(
        AsOfRequests(requests, request_time), view, source, renamed={}
    ).rows()


def get_service_features(
    requests: DataFrame,
    service: FeatureService,
    sources: Mapping[str, DataFrame],
    request_time: str = REQUEST_TIME,
    full_names: bool = False,
) -> DataFrame:
    """Add all of a service's features to each request, using an independent as-of join per view.

    ``sources`` maps source names to DataFrames. A feature is prefixed with its view name on a name collision,
    or always if ``full_names`` is set.
    """
    require_columns(requests, [*(view.key for view in service.views), request_time])
    renames_by_view = {
        view.name: service.renamed_on_clash(
            view, view.features if full_names else requests.columns
        )
        for view in service.views
    }
    joined = AsOfRequests(requests, request_time)
    # Join the widest view last, since joined columns are carried through every later shuffle.
    for index, view in enumerate(
        sorted(service.views, key=lambda view: len(view.features))
    ):
        joined = _join_view(
            joined,
            view,
            sources[view.source],
            renames_by_view[view.name] | {FEATURE_TIMESTAMP: f"_stamp_{index}"},
        )
    feature_cols = [
        renames_by_view[view.name].get(name, name)
        for view in service.views
        for name in view.features
    ]
    return joined.rows().select(*map(quoted, [*requests.columns, *feature_cols]))


def require_columns(requests: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``requests``."""
    missing = [
        column for column in dict.fromkeys(columns) if column not in requests.columns
    ]
    if missing:
        raise ValueError(f"The requests lack the column {', '.join(missing)}")


def _join_view(
    requests: AsOfRequests,
    view: FeatureView,
    source: DataFrame,
    renamed: dict[str, str],
) -> AsOfRequests:
    history = view.ranked(
        view.stamped_within(source, requests.reach(view.ttl))
    ).withColumnsRenamed(renamed)
    daily = view.is_daily(source) and not view.tie_breaker
    return requests.join(
        history,
        view.key,
        renamed.get(FEATURE_TIMESTAMP, FEATURE_TIMESTAMP),
        view.ttl,
        daily=daily,
        hidden=[TIE_BREAKER],
    )
