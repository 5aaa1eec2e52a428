"""Graph algorithms implemented as iterative joins and aggregations.

Every iteration is materialized to shared scratch storage. This truncates lineage, lets Spark choose join
strategies from actual sizes, and limits recomputation after executor loss to the current iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerfold.functions.totals import total
from ledgerfold.operators.edges import EdgesBySource
from ledgerfold.operators.relational import union_all
from ledgerfold.operators.salting import HotKeys, salted_join
from ledgerfold.operators.tiers import count_runs_to_keep
from ledgerfold.scratch import materialize

MAX_BROADCAST_NODES = 1_000_000
MAX_STORED_RUNS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` label of each ``node`` that has an edge to another node.

    ``edges`` has columns ``src`` and ``dst`` and is treated as undirected. Uses randomised contraction
    (Boegeholz, Brand and Todor, 2020): each node merges into the node with the minimum hash among itself and its
    neighbours. The graph shrinks by a constant factor per iteration, even along chains, so the iteration count
    is logarithmic in the graph's size rather than proportional to its diameter.
    """
    mappings: list[DataFrame] = []
    edges = _build_simple_graph(edges)
    while (edge_count := edges.count()) or not mappings:
        mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=len(mappings)))
        )
        edges = _build_simple_graph(_contract_edges(edges, edge_count, mappings[-1]))
    return reduce(_propagate_component_labels, reversed(mappings))


def _build_simple_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return materialize(canonical_edges.filter(col("src") != col("dst")).distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    salt = lit(seed)
    min_hash_endpoint = when(
        xxhash64("src", salt) < xxhash64("dst", salt), col("src")
    ).otherwise(col("dst"))
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"), min_hash_endpoint.alias("offered")
    )
    return candidates.groupBy("node").agg(
        min_by("offered", xxhash64("offered", salt)).alias("component")
    )


def _contract_edges(edges: DataFrame, edge_count: int, mapping: DataFrame) -> DataFrame:
    hubs_by_endpoint = {
        endpoint: HotKeys(edges, [endpoint], edge_count) for endpoint in ("src", "dst")
    }
    for endpoint, hubs in hubs_by_endpoint.items():
        edges = (
            hubs.join(edges, mapping.toDF(endpoint, "component"), "inner")
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return edges


def _propagate_component_labels(
    next_mapping: DataFrame, mapping: DataFrame
) -> DataFrame:
    joined_df = salted_join(
        mapping, next_mapping.toDF("component", "onward"), ["component"]
    )
    return joined_df.select("node", coalesce("onward", "component").alias("component"))


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations, starting from uniform scores.

    ``edges`` has one row per ``src`` and ``dst``, both in ``nodes``, with a positive ``weight``. Dangling nodes
    distribute their score across all nodes. That contribution and the teleport term are the same for every node and
    make the scores sum to 1, so they are tracked as one scalar and only edge contributions are materialized.
    """
    node_count = max(nodes.count(), 1)
    edges = materialize(edges.withColumnRenamed("src", "node"))
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    transition_weight = damping * col("weight") / col("outgoing")
    transitions = materialize(
        salted_join(edges, out_weights, ["node"]).select(
            "node", "dst", transition_weight.alias("share")
        )
    )

    contributions = nodes.select("node", lit(0.0).alias("received")).limit(0)
    score = lit(1 / node_count)
    with EdgesBySource(transitions) as cached_edges:
        for _ in range(iterations):
            by_destination = cached_edges.join(contributions, "left").groupBy(
                col("dst").alias("node")
            )
            contributions = materialize(
                by_destination.agg(F.sum(score * col("share")).alias("received"))
            )
            base_score = (
                1 - contributions.select(total("received")).first()[0]
            ) / node_count
            score = zeroifnull("received") + base_score
    return nodes.join(contributions, "node", "left").select(
        "node", score.alias("score")
    )


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and nearest ``source`` for each reachable ``node``. Ties go to the lowest source.

    ``sources`` has a ``node`` column, and ``edges`` are directed from ``src`` to ``dst``. This is a multi-source
    breadth-first search: each hop materializes candidate paths from the frontier to its neighbours. The search ends
    when a hop yields no candidates, and the best candidate is then selected for each node.
    """
    candidates = materialize(
        sources.select(
            "node", lit(0).alias("hops"), col("node").alias("source")
        ).distinct()
    )
    visited_runs: list[tuple[int, DataFrame]] = []
    with EdgesBySource(
        materialize(edges.withColumnRenamed("src", "node"))
    ) as cached_edges:
        while candidate_count := candidates.count():
            frontier = (
                first_offers(candidates, candidate_count, _union_runs(visited_runs))
                if visited_runs
                else candidates
            )
            visited_runs = _compact_runs([*visited_runs, (candidate_count, candidates)])
            by_destination = cached_edges.join(frontier, "inner").groupBy(
                col("dst").alias("node")
            )
            candidates = materialize(
                by_destination.agg(
                    (F.min("hops") + 1).alias("hops"), F.min("source").alias("source")
                )
            )
    nearest_df = (
        _union_runs([*visited_runs, (0, candidates)])
        .groupBy("node")
        .agg(F.min(struct("hops", "source")).alias("best"))
    )
    return nearest_df.select("node", "best.*")


def first_offers(
    candidates: DataFrame, candidate_count: int, visited: DataFrame
) -> DataFrame:
    """Return the candidates whose ``node`` has not been visited.

    Small candidate sets are broadcast to look up their nodes in ``visited``, so a long tail of small hops never
    shuffles the visited set.
    """
    if candidate_count > MAX_BROADCAST_NODES:
        return candidates.join(visited, "node", "left_anti")
    revisited_nodes = (
        visited.select("node")
        .join(broadcast(candidates.select("node")), "node", "left_semi")
        .distinct()
    )
    return candidates.join(broadcast(revisited_nodes), "node", "left_anti")


def _compact_runs(runs: list[tuple[int, DataFrame]]) -> list[tuple[int, DataFrame]]:
    """Merge small ``(row count, DataFrame)`` runs when there are too many, to keep query plans short."""
    if len(runs) <= MAX_STORED_RUNS:
        return runs
    sizes = [size for size, _ in runs]
    keep_count = count_runs_to_keep(sizes)
    return [
        *runs[:keep_count],
        (
            sum(sizes[keep_count:]),
            materialize(_union_runs(runs[keep_count:]).hint("rebalance")),
        ),
    ]


def _union_runs(runs: list[tuple[int, DataFrame]]) -> DataFrame:
    return union_all(*(df for _, df in runs))
