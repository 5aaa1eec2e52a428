"""Tests for the generic operators: correctness against brute-force results, and behaviour under data skew."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerfold.days import MAX_RANGES, compute_covering_ranges
from ledgerfold.operators.as_of import AsOfRequests
from ledgerfold.operators.edges import EdgesBySource
from ledgerfold.operators.graphs import (
    MAX_STORED_RUNS,
    connected_components,
    first_offers,
    find_nearest_sources,
    pagerank,
)
from ledgerfold.operators.ranges import range_join
from ledgerfold.operators.relational import (
    get_latest_per_key,
    skew_join,
    aggregate_by_entity,
)
from ledgerfold.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ledgerfold.operators.salting import MIN_BLOCK_ROWS_SETTING, salted_join
from ledgerfold.operators.tiers import count_runs_to_keep
from ledgerfold.scratch import materialize
from tests.support import (
    PLAIN_SHUFFLE_CONF,
    SIXTEEN_PARTITIONS_CONF,
    assert_rows,
    get_executed_plan,
    make_df,
    instant,
    get_largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

BROADCAST_LIMIT = "ledgerfold.operators.as_of.MAX_BROADCAST_REQUESTS"
START = instant("2025-03-08")


@pytest.mark.parametrize(
    ("include_current", "block_rows"), [(True, 1), (False, 1), (True, 10_000)]
)
def test_running_aggregates_match_brute_force(spark, include_current, block_rows):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, 1, None, None, 2, n]),
            n,
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for n in range(400)
    ]
    # Null out a long range of values so that entire blocks have no partial aggregate to carry forward.
    rows = [(key, n, None if 100 < n < 300 else value) for key, n, value in rows]
    expected = []
    for key, n, value in rows:
        window_values = [
            v
            for k, m, v in rows
            if k == key and m < n + include_current and v is not None
        ]
        expected.append(
            (
                key,
                n,
                value,
                *(
                    (sum(window_values), max(window_values), min(window_values))
                    if window_values
                    else [None] * 3
                ),
            )
        )
    aggregates = {
        "sum": running_sum("value"),
        "max": running_max("value"),
        "min": running_min("value"),
    }
    df = make_df(spark, "key int, n int, value int", rng.sample(rows, len(rows)))
    with settings(spark, {MIN_BLOCK_ROWS_SETTING: str(block_rows)}):
        assert_rows(
            with_running_aggregates(
                df, ["key"], ["n"], aggregates, include_current=include_current
            ),
            expected,
        )


def test_running_aggregates_support_thousands_of_blocks_per_hot_key(spark):
    df = spark.range(20_000).withColumn("key", col("id") * 0)
    with settings(
        spark, {MIN_BLOCK_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "2000"}
    ):
        totals_df = with_running_aggregates(
            df, ["key"], ["id"], {"total": running_sum("id")}
        )
    assert_rows(totals_df, [(n, 0, n * (n + 1) // 2) for n in range(20_000)])


def test_running_aggregates_distribute_hot_key_across_tasks(spark):
    df = spark.range(8000).withColumn(
        "key", when(col("id") % 4 == 0, col("id")).otherwise(-1)
    )
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        assert (
            get_largest_task_share(
                with_running_aggregates(
                    df, ["key"], ["id"], {"total": running_sum("id")}
                )
            )
            < 0.2
        )


@pytest.mark.parametrize(
    ("ttl", "broadcast_limit"),
    [
        (None, 300),
        (timedelta(hours=3), 0),
        (timedelta(hours=3), 300),
        (timedelta(0), 300),
    ],
)
def test_as_of_join_matches_brute_force(spark, monkeypatch, ttl, broadcast_limit):
    monkeypatch.setattr(BROADCAST_LIMIT, broadcast_limit)
    rng = random.Random(2)

    def sample_key_and_timestamp():
        timestamp = START + timedelta(
            hours=rng.randrange(60), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return rng.choice([1, 1, 1, 2, 3, None]), rng.choice([timestamp] * 9 + [None])

    history = [(*sample_key_and_timestamp(), rng.choice([None, n])) for n in range(80)]
    requests = [(n, *sample_key_and_timestamp()) for n in range(300)]
    expected = []
    for request_id, key, as_of in requests:
        candidates = [
            (ts, value)
            for k, ts, value in history
            if key and k == key and as_of and ts and ts <= as_of
        ]
        unexpired = [
            (ts, value) for ts, value in candidates if ttl is None or as_of - ts <= ttl
        ]
        latest = max(
            unexpired,
            key=lambda row: (row[0], -1 if row[1] is None else row[1]),
            default=(None, None),
        )
        expected.append((request_id, key, as_of, *latest))
    as_of_requests = AsOfRequests(
        make_df(spark, "request int, key int, at timestamp", requests), "at"
    )
    joined_df = as_of_requests.join(
        make_df(spark, "key bigint, stamp timestamp, value int", history),
        "key",
        "stamp",
        ttl,
    ).rows()
    assert dict(joined_df.dtypes)["key"] == "int"
    assert_rows(joined_df, expected)


@pytest.mark.parametrize("key", [1, None])
def test_as_of_join_distributes_requests_with_same_key_and_timestamp(spark, key):
    requests_df = make_df(
        spark,
        "request int, key int, at timestamp",
        [(n, key, START) for n in range(4000)],
    )
    history_df = make_df(spark, "key int, stamp timestamp", [(1, START)])
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        joined_df = (
            AsOfRequests(requests_df, "at")
            .join(history_df, "key", "stamp", daily=True)
            .rows()
        )
        assert get_largest_task_share(joined_df) < 0.2
    assert_rows(joined_df.groupBy("stamp").count(), [(START if key else None, 4000)])


@pytest.mark.parametrize("request_count", [2, 3])
def test_requests_are_broadcast_only_up_to_the_limit(spark, monkeypatch, request_count):
    monkeypatch.setattr(BROADCAST_LIMIT, 2)
    requests_df = make_df(spark, "key int, at timestamp", [(1, START)] * request_count)
    history_df = make_df(spark, "key int, stamp timestamp", [(1, START)])
    joined_df = (
        AsOfRequests(requests_df, "at")
        .join(history_df, "key", "stamp", timedelta(1))
        .rows()
    )
    assert ("Broadcast" in get_executed_plan(joined_df)) == (request_count <= 2)


def test_range_join_finds_each_containing_range_once(spark):
    rng = random.Random(3)
    days = [date(1969, 12, 1) + timedelta(n) for n in range(70)]
    points = [(rng.randrange(2), rng.choice(days)) for _ in range(40)]
    ranges = [(rng.randrange(2), rng.choice(days), rng.choice(days)) for _ in range(40)]
    joined_df = range_join(
        make_df(spark, "key int, day date", points),
        make_df(spark, "key int, first date, last date", ranges),
        "key",
        "day",
        ("first", "last"),
        bin_days=7,
    )
    assert_rows(
        joined_df,
        [
            (key, day, start, end)
            for key, day in points
            for k, start, end in ranges
            if k == key and start <= day <= end
        ],
    )


def test_skew_join_lets_aqe_split_hot_key(spark):
    key = when(col("id") % 2 == 0, col("id") % 100).otherwise(0)
    skewed_df = spark.range(40_000, numPartitions=8).withColumn("key", key)
    skew_join_conf = SIXTEEN_PARTITIONS_CONF | {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        counts_df = skewed_df.groupBy("key").count()
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            skew_join(skewed_df, counts_df, ["key"]).distinct()
        )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("block_rows", [1, 10_000])
def test_salted_join_matches_unsalted_join(spark, how, block_rows):
    rng = random.Random(3)
    keys = [
        rng.choice([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (1, None), (n, "b")])
        for n in range(600)
    ]
    df = make_df(
        spark,
        "key int, kind string, item int",
        [(*key, n % 3) for n, key in enumerate(keys)],
    ).repartition(5)
    lookup_rows = [
        (1, "a", 10),
        (1, "a", 11),
        (None, "a", 12),
        (-1, "c", 13),
        *((n, "b", n) for n in range(300)),
    ]
    lookup_df = make_df(spark, "key bigint, kind string, value int", lookup_rows)
    with settings(
        spark, PLAIN_SHUFFLE_CONF | {MIN_BLOCK_ROWS_SETTING: str(block_rows)}
    ):
        salted_df = salted_join(df, lookup_df, ["key", "kind"], how)
        unsalted_df = df.join(lookup_df, ["key", "kind"], how)
        assert ("_salt" in get_physical_plan(salted_df)) == (
            block_rows == 1
        ) and salted_df.columns == unsalted_df.columns
        assert_rows(salted_df, collect_sorted_rows(unsalted_df))


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_without_aqe(spark, hot_key):
    key = when(col("id") % 2 == 0, col("id")).otherwise(hot_key)
    df = spark.range(16_000, numPartitions=32).select(key.alias("key"))
    lookup_df = spark.range(100).toDF("key")
    with settings(spark, PLAIN_SHUFFLE_CONF):
        assert get_largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
        assert get_largest_task_share(salted_join(df, lookup_df, ["key"])) < 0.2


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="left and inner"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_latest_per_key_reduces_before_the_shuffle(spark):
    latest_df = get_latest_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"]
    )
    assert get_executed_plan(latest_df).count("WindowGroupLimit") == 2
    assert_rows(latest_df, [(98, 0), (99, 1)])


def test_aggregate_by_entity_keeps_entities_without_facts_and_drops_unmatched_facts(
    spark,
):
    entities_df = make_df(spark, "key int", [(1,), (2,)])
    facts_df = make_df(spark, "key int, value int", [(1, 5), (1, 6), (3, 7), (None, 8)])
    assert_rows(
        aggregate_by_entity(entities_df, facts_df, ["key"], F.sum("value")),
        [(1, 11), (2, None)],
    )


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        "ledgerfold.operators.graphs.materialize",
        lambda df: materialize_calls.append(1) or materialize(df),
    )
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, -1) for n in range(1000, 1100)]
    edges_df = make_df(
        spark,
        "src bigint, dst bigint",
        [*chain, *star, *star, (2000, 2001), (3000, 3000)],
    )
    components = {}
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        components.setdefault(component, set()).add(node)
    assert sorted(components.values(), key=len) == [
        {2000, 2001},
        {-1, *range(1000, 1100)},
        set(range(301)),
    ]
    assert len(materialize_calls) < 40


def test_edges_are_shuffled_once_and_hub_is_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("ledgerfold.operators.edges.EDGES_PER_TASK", 500)
    monkeypatch.setattr("ledgerfold.operators.edges.MIN_HUB_EDGES", 1)
    source = when(col("id") % 2 == 0, col("id") % 1000).otherwise(0)
    edges_df = spark.range(8000).select(source.alias("node"), col("id").alias("dst"))
    values_df = spark.range(1000).select(
        col("id").alias("node"), (col("id") + 1).alias("value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), EdgesBySource(
        edges_df
    ) as edges_by_source:
        joined_df = edges_by_source.join(values_df, "left")
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert get_largest_task_share(joined_df) < 0.2
        assert_rows(
            joined_df, [(node, dst, node + 1) for node, dst in edges_df.collect()]
        )


def test_pagerank_redistributes_dangling_node_scores(spark):
    nodes_df = make_df(spark, "node bigint", [(1,), (2,), (3,), (4,)])
    edges_df = make_df(
        spark,
        "src bigint, dst bigint, weight double",
        [(1, 2, 3.0), (1, 3, 1.0), (2, 1, 5.0)],
    )
    base_score = 0.2 / 4 + 0.8 * 0.5 / 4
    expected = [
        (1, base_score + 0.8 / 4),
        (2, base_score + 0.6 / 4),
        (3, base_score + 0.2 / 4),
        (4, base_score),
    ]
    assert_rows(pagerank(nodes_df, edges_df, iterations=1, damping=0.8), expected)


def test_nearest_sources_follows_edge_direction_and_breaks_ties_by_lowest_source(spark):
    edges = [
        (1, 3),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 3),
        (5, 6),
        (6, 2),
        (2, 7),
        (3, 7),
        (9, 1),
    ]
    nearest_df = find_nearest_sources(
        make_df(spark, "node bigint", [(2,), (1,)]),
        make_df(spark, "src bigint, dst bigint", edges),
    )
    assert_rows(
        nearest_df,
        [(1, 0, 1), (2, 0, 2), (3, 1, 1), (4, 2, 1), (5, 3, 1), (6, 4, 1), (7, 1, 2)],
    )


def test_nearest_sources_does_not_shuffle_visited_nodes_for_small_frontiers(
    spark, monkeypatch
):
    plans = []

    def capture_frontier_plan(candidates_df, size, visited):
        plans.append(
            (
                size,
                get_physical_plan(
                    frontier_df := first_offers(candidates_df, size, visited)
                ),
            )
        )
        return frontier_df

    monkeypatch.setattr("ledgerfold.operators.graphs.MAX_BROADCAST_NODES", 100)
    monkeypatch.setattr(
        "ledgerfold.operators.graphs.first_offers", capture_frontier_plan
    )
    leaves = range(1000, 4000)
    chain = range(1, MAX_STORED_RUNS + 4)
    edges = [
        *((0, node) for node in leaves),
        *((node - 1, node) for node in chain),
        *((node, 1000) for node in chain),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nearest_df = find_nearest_sources(
            make_df(spark, "node bigint", [(0,)]),
            make_df(spark, "src bigint, dst bigint", edges),
        )
    assert_rows(
        nearest_df,
        [
            (0, 0, 0),
            *((node, 1, 0) for node in leaves),
            *((node, node, 0) for node in chain),
        ],
    )

    small_frontier_plans = [plan for size, plan in plans if size <= 100]
    assert len(small_frontier_plans) == len(chain)
    for plan in small_frontier_plans:
        semi_join_subplan = plan[plan.index("LeftSemi") :]
        assert (
            "hashpartitioning" not in semi_join_subplan and "SortMergeJoin" not in plan
        )
        assert plan.count("LeftSemi") <= MAX_STORED_RUNS


def test_run_compaction_has_bounded_write_amplification():
    run_sizes, rows_rewritten = [], 0
    for _ in range(5000):
        run_sizes.append(1)
        if len(run_sizes) > 16:
            keep_count = count_runs_to_keep(run_sizes)
            run_sizes[keep_count:] = [sum(run_sizes[keep_count:])]
            rows_rewritten += run_sizes[-1]
    assert rows_rewritten < 5000 * 8


def test_covering_ranges_include_all_days_and_skip_widest_gaps():
    assert compute_covering_ranges([], 1, 1) == []
    assert compute_covering_ranges([100, 10, 13, 10], before=2, after=0) == [
        (8, 13),
        (98, 100),
    ]
    days = [n * n for n in range(100)]
    ranges = compute_covering_ranges(days, 0, 0)
    assert ranges == [
        (0, days[-MAX_RANGES]),
        *((day, day) for day in days[1 - MAX_RANGES :]),
    ]


def test_as_of_join_distributes_null_keys_without_block_boundaries(spark):
    requests_df = make_df(
        spark,
        "request int, key int, at timestamp",
        [(n, None, START) for n in range(2000)],
    )
    history_df = make_df(spark, "key int, stamp timestamp", [(1, START)])
    with settings(spark, PLAIN_SHUFFLE_CONF | {MIN_BLOCK_ROWS_SETTING: "50000"}):
        assert (
            get_largest_task_share(
                AsOfRequests(requests_df, "at").join(history_df, "key", "stamp").rows()
            )
            < 0.2
        )
