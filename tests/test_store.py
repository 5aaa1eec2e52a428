"""Tests for feature views, the registry, retrieval, serving and feature history maintenance."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerfold.operators.salting import MIN_BLOCK_ROWS_SETTING
from ledgerfold.sources.layouts import REQUESTS_SCHEMA
from ledgerfold.sources.stored import StoredTable
from ledgerfold.store.comparison import get_changed_values, compare_with_history
from ledgerfold.store.declarations import Declarations
from ledgerfold.store.definitions import ACCOUNT, CLIENT
from ledgerfold.store.history import add_features, expire_history, store_history
from ledgerfold.store.on_demand import compute_request_time_features
from ledgerfold.store.registry import Registry
from ledgerfold.store.retrieval import get_service_features, get_view_features
from ledgerfold.store.serving import ServingTables
from ledgerfold.store.views import FeatureService, FeatureView
from tests.support import (
    PLAIN_SHUFFLE_CONF,
    assert_rows,
    make_bank,
    get_executed_plan,
    make_df,
    instant,
    get_largest_task_share,
    collect_sorted_rows,
    settings,
    stopped_after,
)

VIEW = FeatureView(
    "levels",
    ACCOUNT,
    "level_history",
    {"level": "float"},
    timedelta(30),
    tags={"team": "risk"},
)
SERVICE = FeatureService("scoring", (VIEW,))
DECLARATIONS = Declarations.of(SERVICE)


def make_history_df(spark, *rows):
    parsed_rows = [
        (account_id, date.fromisoformat(day), level) for account_id, day, level in rows
    ]
    return make_df(
        spark, "account_id int, feature_date date, level double", parsed_rows
    )


def make_requests_df(spark, *rows):
    parsed_rows = [(account_id, instant(ts) if ts else None) for account_id, ts in rows]
    return make_df(spark, "account_id bigint, event_timestamp timestamp", parsed_rows)


@pytest.fixture(scope="module")
def history(spark):
    return make_history_df(
        spark,
        (1, "2025-03-01", 1.0),
        (1, "2025-05-01", None),
        (2, "2025-04-01", 16_777_217.0),
    )


@pytest.fixture
def serving(spark, tmp_path):
    return ServingTables(spark, tmp_path, SERVICE)


def test_conform_selects_and_casts_declared_columns(history):
    conformed_df = VIEW.conform(
        history.filter("account_id = 2").withColumn("internal", lit(1))
    )
    assert conformed_df.dtypes == [
        ("account_id", "bigint"),
        ("feature_timestamp", "timestamp"),
        ("level", "float"),
    ]
    assert collect_sorted_rows(conformed_df) == [
        (2, instant("2025-04-01"), 16_777_216.0)
    ]


@pytest.mark.parametrize("column", ["account_id", "feature_date", "level"])
def test_invalid_source_schema_is_rejected_and_nothing_is_registered(
    spark, history, tmp_path, column
):
    registry = Registry(spark, tmp_path)
    with pytest.raises(ValueError, match=f"{column} is missing"):
        registry.apply(DECLARATIONS, lambda _: history.drop(column))
    with pytest.raises(ValueError, match=f"{column} is string"):
        registry.apply(DECLARATIONS, lambda _: history.withColumn(column, lit("text")))
    assert registry.views() == {}


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: replace(VIEW, ttl=timedelta(-1)), "negative time-to-live"),
        (lambda: VIEW.extended(history="array<int>"), "unsupported type"),
        (lambda: VIEW.extended(level="double"), "already has level"),
        (lambda: FeatureService("doubled", (VIEW, VIEW)), "lists a view twice"),
    ],
)
def test_invalid_declaration_is_rejected(declare, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare()


def test_registry_apply_records_only_changed_declarations(spark, history, tmp_path):
    def apply(declarations: Declarations) -> list[str]:
        return Registry(spark, tmp_path).apply(declarations, lambda _: history)

    assert apply(DECLARATIONS) == ["levels", "scoring"]
    files = sorted(tmp_path.iterdir())
    assert apply(DECLARATIONS) == []
    assert sorted(tmp_path.iterdir()) == files
    assert Registry(spark, tmp_path).service("scoring") == SERVICE
    assert apply(DECLARATIONS.edited("levels", ttl=timedelta(hours=1))) == ["levels"]


def test_ttl_bounds_are_inclusive(spark, history):
    expected = {
        "2025-02-28 23:59:59.999999": None,
        "2025-03-01": instant("2025-03-01"),
        "2025-03-31": instant("2025-03-01"),
        "2025-03-31 00:00:00.000001": None,
    }
    result_df = get_view_features(
        make_requests_df(spark, *((1, ts) for ts in expected)), VIEW, history
    )
    assert_rows(
        result_df.select("event_timestamp", "feature_timestamp"),
        zip(map(instant, expected), expected.values()),
    )


def test_retrieval_scans_only_history_within_ttl_of_requests(spark, history, tmp_path):
    stored_df = store_history(VIEW, history, tmp_path).read()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            get_view_features(
                make_requests_df(spark, (1, "2025-05-10")), VIEW, stored_df
            )
        )
    assert (
        "GreaterThanOrEqual(feature_date,2025-04-10), LessThanOrEqual(feature_date,2025-05-10)"
        in plan
    )


def test_late_request_adds_only_its_own_date_range_to_scan(spark, history, tmp_path):
    stored_df = store_history(VIEW, history, tmp_path).read()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            get_view_features(
                make_requests_df(spark, (1, "2025-05-10"), (1, "2024-01-31")),
                VIEW,
                stored_df,
            )
        )
    assert (
        "LessThanOrEqual(feature_date,2024-01-31)),And(GreaterThanOrEqual(feature_date,2025-04-10)"
        in plan
    )


def test_service_joins_views_independently_and_prefixes_conflicting_names(
    spark, history
):
    client_view = FeatureView(
        "people",
        CLIENT,
        "people",
        {"level": "bigint"},
        timedelta(hours=1),
        event_time="seen_at",
    )
    people_df = make_df(
        spark,
        "client_id bigint, seen_at timestamp, level int",
        [(7, instant("2025-06-15 09:30"), 70)],
    )
    request_rows = [
        (1, 7, 1, None, instant("2025-06-15 10:00")),
        (2, None, 1, None, instant("2025-03-02")),
    ]
    service = FeatureService("both", (VIEW, client_view))
    sources = {VIEW.source: history, "people": people_df}
    result_df = get_service_features(
        make_df(spark, REQUESTS_SCHEMA, request_rows), service, sources
    )
    assert_rows(
        result_df.select("request_id", "levels__level", "people__level"),
        [(1, None, 70), (2, 1.0, None)],
    )


@pytest.mark.parametrize("column", ["account_id", "event_timestamp"])
def test_requests_missing_join_key_or_timestamp_column_are_rejected(
    spark, history, column
):
    with pytest.raises(ValueError, match=column):
        get_service_features(
            make_requests_df(spark).drop(column), SERVICE, {VIEW.source: history}
        )


def test_publish_writes_latest_row_per_entity_in_date_range(history, serving):
    published_df = serving.publish_key_values(
        {VIEW.source: history}, date(2025, 3, 1), date(2025, 5, 1)
    )
    expected = [
        (1, instant("2025-05-01"), None),
        (2, instant("2025-04-01"), 16_777_216),
    ]
    assert_rows(
        published_df.select("entity_id", "feature_timestamp", "float_value"), expected
    )


def test_interrupted_publish_preserves_previous_table(spark, history, serving):
    sources = {VIEW.source: history}
    published_rows = collect_sorted_rows(
        serving.publish_key_values(sources, date(2025, 4, 2), date(2025, 5, 1))
    )
    assert published_rows == [("levels", 1, "level", instant("2025-05-01"), None, None)]
    with stopped_after(0):
        serving.publish_key_values(sources, None, date(2025, 4, 1))
    assert_rows(
        StoredTable(spark, f"{serving.folder}/key_values").read(), published_rows
    )


def test_offline_view_is_excluded_from_publish_and_lookup(spark, history, tmp_path):
    service = FeatureService(
        "mixed", (VIEW, replace(VIEW, name="offline", online=False))
    )
    serving = ServingTables(spark, tmp_path, service)
    serving.publish({VIEW.source: history}, None, date(2026, 1, 1))
    assert [path.name for path in tmp_path.iterdir()] == ["levels"]
    with pytest.raises(ValueError, match="isn't served"):
        serving.lookup(make_requests_df(spark), [("offline", "level")])


def test_catch_up_resumes_after_interruption_and_never_rewinds(history, serving):
    sources = {VIEW.source: history}
    april = date(2025, 4, 1)
    june = date(2025, 6, 1)
    serving.catch_up(sources, april)
    with stopped_after(0):
        serving.catch_up(sources, june)
    assert serving.taken_through("levels") == instant("2025-04-01")
    for end_date in (june, april, june):
        serving.catch_up(sources, end_date)
    serving_df = serving.table("levels").read().drop("level")
    assert_rows(
        serving_df,
        [(1, instant("2025-05-01"), june), (2, instant("2025-04-01"), april)],
    )


def test_lookup_distinguishes_null_feature_from_missing_entity(spark, history, serving):
    serving.publish({VIEW.source: history}, None, date(2026, 1, 1))
    entities_df = make_df(spark, "account_id bigint", [(1,), (3,), (None,)])
    result_df = serving.lookup(entities_df, [("levels", "level")])
    assert_rows(result_df, [(1, True, None), (3, False, None), (None, False, None)])


def test_lookup_avoids_skew_from_null_join_keys(spark, history, serving):
    serving.publish({VIEW.source: history}, None, date(2026, 1, 1))
    entities_df = spark.range(3000).withColumn(
        "account_id", when(col("id") % 3 == 2, col("id"))
    )
    with settings(spark, PLAIN_SHUFFLE_CONF):
        result_df = serving.lookup(entities_df, [("levels", "level")])
        assert get_largest_task_share(result_df) < 0.2
    assert_rows(result_df.groupBy("account_found").count(), [(True, 1), (False, 2999)])


@pytest.mark.parametrize("wanted", [("unknown", "level"), ("levels", "unknown")])
def test_lookup_rejects_unknown_view_or_feature(spark, serving, wanted):
    with pytest.raises(ValueError, match="unknown"):
        serving.lookup(make_requests_df(spark), [wanted])


def test_compare_with_history_reports_online_offline_consistency(spark):
    served_rows = [
        (1, "2025-05-01", None),
        (2, "2025-05-01", 1.0),
        (3, "2025-01-01", 1.0),
        (4, "2025-04-30", 1.0),
    ]
    history_df = make_history_df(
        spark,
        *served_rows,
        (2, "2025-05-01", 2.0),
        *((n, "2025-05-01", 1.0) for n in (4, 5, 6)),
    )
    serving_df = VIEW.conform(
        make_history_df(spark, *served_rows, (6, "2025-06-01", 1.0))
    )
    comparison_df = compare_with_history(VIEW, serving_df, history_df, date(2025, 5, 2))
    statuses = ["consistent", "different", "expired", "outdated", "not_served", "ahead"]
    assert_rows(comparison_df.select("account_id", "status"), enumerate(statuses, 1))


def test_changes_include_nulled_values_and_added_or_removed_entities(spark):
    previous_df = make_history_df(
        spark,
        *((n, "2025-05-01", 1.0) for n in (1, 3)),
        *((n, "2025-05-01", None) for n in (2, 5)),
    )
    current_df = make_history_df(
        spark, (1, "2025-05-02", 1.0), *((n, "2025-05-02", None) for n in (2, 3, 4))
    )
    changes_df = get_changed_values(
        VIEW, VIEW.conform(previous_df), VIEW.conform(current_df)
    )
    assert_rows(
        changes_df.select("entity_id", "float_value", "removed"),
        [(n, None, n == 5) for n in (3, 4, 5)],
    )


def test_expiry_preserves_retrieval_results_on_and_after_cutoff(spark, tmp_path):
    days = {
        1: ["08-31"],
        2: ["07-01", "09-01"],
        3: ["09-10", "09-20", "10-02"],
        4: ["09-30", "10-01", "11-01"],
    }
    rows = [
        (account_id, f"2025-{day}", 1.0)
        for account_id in days
        for day in days[account_id]
    ]
    table = store_history(VIEW, make_history_df(spark, *rows), tmp_path)
    cutoff = date(2025, 10, 1)
    requests_df = make_requests_df(
        spark,
        *((account_id, f"2025-10-0{day}") for account_id in days for day in (1, 2, 9)),
    )
    expected = collect_sorted_rows(get_view_features(requests_df, VIEW, table.read()))
    november_files = table.read(["2025-11"]).inputFiles()

    with stopped_after(0):
        expire_history(VIEW, table, cutoff)
    report_df = expire_history(VIEW, table, cutoff).drop("oldest_kept")
    assert_rows(report_df, [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 2, 1)])
    assert_rows(get_view_features(requests_df, VIEW, table.read()), expected)
    assert table.read(["2025-11"]).inputFiles() == november_files
    assert_rows(expire_history(VIEW, table, cutoff).agg(F.sum("removed_rows")), [(0,)])


def test_expiry_frees_storage_only_when_retention_is_set(history, tmp_path):
    table = store_history(VIEW, history, tmp_path)
    expire_history(VIEW, table, date(2025, 4, 15))
    assert table.read_all_files().count() > 3
    report_df = expire_history(VIEW, table, date(2025, 5, 15), retain=timedelta(0))
    assert_rows(report_df.drop("oldest_kept"), [(1, 1, 0), (2, 0, 1)])
    assert_rows(table.read_all_files(), [(1, date(2025, 5, 1), None)])


def test_add_features_rewrites_only_affected_partitions(spark, history, tmp_path):
    table = store_history(VIEW, history, tmp_path)
    unaffected_files = table.read(["2025-03", "2025-04"]).inputFiles()
    values_df = make_history_df(
        spark, (1, "2025-05-01", 9.0), (8, "2025-05-01", 9.0)
    ).withColumnRenamed("level", "peak")
    extended_view = add_features(VIEW, table, values_df, peak="float")
    assert_rows(
        extended_view.conform(table.read()).select("account_id", "peak"),
        [(1, None), (1, 9.0), (2, None)],
    )
    assert set(unaffected_files) < set(table.read().inputFiles())


@pytest.mark.parametrize(
    ("block_rows", "broadcast_limit"), [(1, 0), (1, 10), (10_000, 10)]
)
def test_window_sums_keep_cent_precision_after_large_running_total(
    spark, monkeypatch, block_rows, broadcast_limit
):
    monkeypatch.setattr(
        "ledgerfold.store.on_demand.MAX_BROADCAST_REQUESTS", broadcast_limit
    )
    entries = [(5e13 + 0.01, "2025-01-01")] * 20
    entries += [(0.07, "2025-06-01"), (0.29, "2025-07-01"), (5, "2025-07-01 00:00:01")]
    transactions = [
        {
            "trans_id": n,
            "account_id": 1,
            "type": "CREDIT",
            "amount": amount,
            "balance": n,
            "posted_at": instant(ts),
        }
        for n, (amount, ts) in enumerate(entries)
    ]
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [(n, None, 1, None, instant(f"2025-0{n}-01")) for n in (6, 7)],
    )
    with settings(spark, {MIN_BLOCK_ROWS_SETTING: str(block_rows)}):
        features_df = compute_request_time_features(
            requests_df, make_bank(spark, trans=transactions * 2).transactions
        )
    assert collect_sorted_rows(features_df) == [
        (6, 1, 0.07, 0.0, 20.0),
        (7, 2, 0.36, 0.0, 21.0),
    ]
