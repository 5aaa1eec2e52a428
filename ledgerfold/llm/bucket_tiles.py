"""Find the remaining edges between trees of near-duplicates, in LSH buckets of any size.

A bucket's pairs are compared by sketch within *tiles* of bounded size, and are never materialized as rows. Each tile
then verifies its candidate pairs on their full shingle sets, and emits only the edges needed to connect its trees.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerfold.llm import ragged
from ledgerfold.llm.shingles import SimilarityConfig
from ledgerfold.llm.tasks import Columns, map_batches, split_batches
from ledgerfold.operators.salting import HotKeys, salted_join
from ledgerfold.scratch import materialize, materialize_and_clean_shuffles

# A tile has two blocks of about this many bytes of text, where each node counts as at least NODE_BYTES.
BLOCK_BYTES = 4 << 20
NODE_BYTES = 16 << 10
# With up to this many blocks outside a bucket's largest tree, comparing sketches is cheaper than prefiltering.
MAX_UNSCREENED_BLOCKS = 4

BUCKET_KEYS = ("band", "bucket")
_TILE_KEYS = (*BUCKET_KEYS, "tile")
_PAIR_BATCH_SIZE = 1 << 13


def find_cross_tree_edges(
    candidates: DataFrame,
    trees: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return edges from ``src`` to ``dst`` that connect any two trees with near-duplicate nodes in a shared bucket.

    ``candidates`` has each ``node`` with its ``buckets``, ``registers``, ``n_shingles``, ``text`` and ``text_bytes``,
    and ``trees`` maps it to its ``tree``. A text is shuffled only to the tiles in which its sketch has a match.
    """

    def collect_tile_members(members: DataFrame, *fields: str) -> DataFrame:
        node_attributes = candidates.select(
            "node", *(name for name in fields if name not in members.columns)
        )
        sorted_members = sort_array(collect_list(struct(*fields)))
        return (
            members.join(node_attributes, "node")
            .groupBy(*_TILE_KEYS)
            .agg(sorted_members.alias("members"))
        )

    hot_buckets = HotKeys(candidates.select(inline("buckets")), BUCKET_KEYS)
    tiles = _tiles(
        *_find_multi_tree_buckets(
            candidates, trees, hot_buckets, similarity, block_bytes
        ),
        hot_buckets,
    )
    sketches = collect_tile_members(
        tiles, "block", "node", "tree", "n_shingles", "registers"
    )
    schema = "band int, bucket long, tile array<long>, node long, tree long, partners array<long>"
    sketch_matches = map_batches(
        sketches, schema, partial(map, partial(_compare_sketches, similarity))
    )
    texts = collect_tile_members(sketch_matches, "node", "tree", "partners", "text")
    return map_batches(texts, "src long, dst long", partial(_verify_edges, similarity))


def _find_multi_tree_buckets(
    candidates: DataFrame,
    trees: DataFrame,
    hot_buckets: HotKeys,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes in each bucket, and the block plan for the buckets that contain multiple trees."""
    node_bytes = greatest("text_bytes", lit(NODE_BYTES)).alias("load")
    entries = candidates.join(trees, "node").select(
        "node", "tree", node_bytes, inline("buckets")
    )
    block_plan = materialize(_plan_bucket_blocks(entries, block_bytes))
    oversized_buckets = block_plan.filter(
        col("outside") > MAX_UNSCREENED_BLOCKS
    ).select(*BUCKET_KEYS, lit(True).alias("crowded"))
    if oversized_buckets.isEmpty():
        return entries, block_plan
    entries = hot_buckets.join(entries, oversized_buckets)
    nodes_to_prefilter = (
        entries.filter("crowded")
        .select("node", "tree")
        .distinct()
        .join(candidates, "node")
    )
    entries = entries.join(
        _find_isolated_nodes(nodes_to_prefilter, similarity).withColumn(
            "loner", lit(True)
        ),
        "node",
        "left",
    )
    entries = materialize_and_clean_shuffles(
        entries.filter(isnull("crowded") | isnull("loner")).drop("crowded", "loner")
    )
    return entries, _plan_bucket_blocks(entries, block_bytes)


def _plan_bucket_blocks(entries: DataFrame, block_bytes: int) -> DataFrame:
    """Return each multi-tree bucket's ``largest`` tree, and the block counts ``inside`` and ``outside`` that tree."""
    tree_sizes = entries.groupBy(*BUCKET_KEYS, "tree").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "tree"))
    block_plan = tree_sizes.groupBy(*BUCKET_KEYS).agg(
        largest["tree"].alias("largest"),
        ceil(largest["load"] / block_bytes).alias("inside"),
        ceil((F.sum("load") - largest["load"]) / block_bytes).alias("outside"),
    )
    return block_plan.filter(col("outside") > 0)


def _find_isolated_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that share too few shingles with all other trees combined to have an edge to any of them.

    A frequently repeated passage inflates buckets with such nodes, and this exact prefilter avoids comparing them
    pairwise.
    """
    schema = "node long, tree long, n_shingles long, shingles array<long>"
    texts = nodes.select("node", "tree", "n_shingles", "text")
    shingle_sets = materialize(
        map_batches(texts, schema, partial(_add_shingles, similarity))
    )
    shingles = shingle_sets.withColumn("shingle", explode("shingles")).drop("shingles")
    single_tree_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("tree") == F.max("tree")).alias("private"))
        .filter("private")
    )
    counts = (
        salted_join(shingles, single_tree_shingles, ["shingle"], "inner")
        .groupBy("node", "n_shingles")
        .count()
    )
    return counts.filter(
        100 * col("count") > (100 - similarity.min_percent) * col("n_shingles")
    ).select("node")


def _add_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for nodes in split_batches(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in similarity.shingle_sets(nodes["text"])
        ]
        yield nodes.append_column("shingles", pa.array(shingle_sets))


def _tiles(
    entries: DataFrame, block_plan: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    """Assign nodes to tiles that cover all cross-tree pairs in each bucket.

    Nodes outside a bucket's largest tree are hashed into its first blocks, and those inside into the rest. Each of the
    first blocks forms a tile with itself and with every later block. There are no tiles within the largest tree.
    """
    inside, outside, block, other_block = map(
        col, ("inside", "outside", "block", "other")
    )
    in_largest = col("tree") == col("largest")
    node_hash = xxhash64("node")
    assignments = hot_buckets.join(entries, block_plan, "inner").select(
        *BUCKET_KEYS,
        "node",
        "tree",
        when(in_largest, outside + pmod(node_hash, inside))
        .otherwise(pmod(node_hash, outside))
        .alias("block"),
        explode(
            sequence(lit(0), when(in_largest, outside).otherwise(outside + inside) - 1)
        ).alias("other"),
    )
    return assignments.withColumn(
        "tile", array(least(block, other_block), greatest(block, other_block))
    ).drop("other")


def _compare_sketches(similarity: SimilarityConfig, tiles: pa.RecordBatch) -> Columns:
    """Return the members of candidate pairs, each with its ``partners`` that come later in the tile.

    A pair is emitted only for the first band it shares.
    """
    members, offsets = ragged.from_lists(tiles["members"])
    block, node, tree, sizes = (
        members.field(name).to_numpy()
        for name in ("block", "node", "tree", "n_shingles")
    )
    sketches = similarity.read_sketches(members.field("registers"))
    tile_indices = ragged.owners(offsets)
    band = tiles["band"].to_numpy()[tile_indices]
    lower_block, upper_block = (
        tiles["tile"].flatten().to_numpy().reshape(-1, 2)[tile_indices].T
    )
    block_offsets = ragged.run_offsets(tile_indices, block)
    first_partner = np.where(
        lower_block == upper_block,
        np.arange(len(members)) + 1,
        np.repeat(block_offsets[1:], np.diff(block_offsets)),
    )
    partner_counts = offsets[tile_indices + 1] - first_partner

    candidate_pairs = [np.empty((2, 0), np.int64)]
    for chunk in ragged.slice_by_budget(partner_counts, _PAIR_BATCH_SIZE):
        pair_offsets = ragged.sizes_to_offsets(partner_counts[chunk])
        left = chunk.start + ragged.owners(pair_offsets)
        pairs = np.array(
            [left, first_partner[left] + ragged.local_indices(pair_offsets)]
        )
        pairs = pairs[:, tree[pairs[0]] != tree[pairs[1]]]
        pairs = pairs[:, similarity.may_be_linked(sketches, sizes, *pairs)]
        candidate_pairs.append(
            pairs[:, similarity.first_shared_band(*sketches[pairs]) == band[pairs[0]]]
        )

    left, right = np.concatenate(candidate_pairs, axis=1)
    matched_indices = np.union1d(left, right)
    partners = ragged.to_lists(
        node[right], np.append(np.searchsorted(left, matched_indices), len(left))
    )
    keys = {
        name: tiles[name].take(tile_indices[matched_indices]) for name in _TILE_KEYS
    }
    return keys | {
        "node": node[matched_indices],
        "tree": tree[matched_indices],
        "partners": partners,
    }


def _verify_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tiles in batches:
        edges = [
            edge
            for tile in tiles["members"]
            for edge in _find_spanning_edges(similarity, tile.values)
        ]
        yield {"src": [edge[0] for edge in edges], "dst": [edge[1] for edge in edges]}


def _find_spanning_edges(
    similarity: SimilarityConfig, members: pa.StructArray
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs on their full shingle sets, skipping pairs whose trees are already connected."""
    nodes = members.field("node").to_numpy()
    trees = members.field("tree").to_numpy().copy()
    shingle_sets = similarity.shingle_sets(members.field("text"))
    for member, partners in enumerate(members.field("partners")):
        for partner in np.searchsorted(nodes, partners.values.to_numpy()):
            if trees[member] != trees[partner] and similarity.are_linked(
                shingle_sets[member], shingle_sets[partner]
            ):
                yield trees[member], trees[partner]
                trees[trees == trees[partner]] = trees[member]
