"""Group near-duplicate documents using SetSketch LSH banding, a likelihood test and exact verification.

Texts with identical shingle sets form one *node*, and nodes that match on a band of registers share a *bucket*. To
find connected components without enumerating every pair in a bucket:

1. Compare each node with one *pivot*, the most central node of its buckets. Verified edges form trees, and a large
   group of near-duplicates usually ends up in a single tree at the cost of one comparison per member.
2. In buckets that still contain multiple trees, use ``bucket_tiles`` to resolve every cross-tree pair. Pairs within
   a tree are already connected.
3. Compute connected components over the trees to get the final groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from ledgerfold.llm.bucket_tiles import BLOCK_BYTES, BUCKET_KEYS, find_cross_tree_edges
from ledgerfold.llm.documents import (
    DOC_KEYS,
    select_keyed_documents,
    doc_id,
    select_one_per_key,
)
from ledgerfold.llm.set_sketch import REGISTER_TYPE, sketch
from ledgerfold.llm.shingles import SimilarityConfig
from ledgerfold.llm.tasks import (
    Columns,
    map_batches,
    split_batches,
    with_computed_columns,
)
from ledgerfold.operators.graphs import connected_components
from ledgerfold.operators.salting import salted_join
from ledgerfold.scratch import materialize, materialize_and_clean_shuffles


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (whether the two ids match) for each row.

    ``component_id`` is the smallest id in the connected component, with nulls last. Texts that are null or have no
    words are never linked. Rows that share an id are linked only through text similarity.
    """
    component_id = col("first.doc_id")
    return _find_components(docs, similarity, block_bytes).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unmodified row per ``group_near_duplicates`` group, choosing the smallest id."""
    groups_df = _find_components(docs, similarity, BLOCK_BYTES)
    return select_one_per_key(
        docs, groups_df.filter(col("document") == col("first")).select("first.*")
    )


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each ``document`` with its group's canonical document as ``first``."""
    schema = "doc_id long, id long, tag long, n_shingles long, digest binary, registers binary"
    sketches_df = map_batches(
        select_keyed_documents(docs, doc_id()),
        schema,
        partial(_sketch_documents, similarity),
    )
    document_key = struct(isnull("doc_id").alias("nameless"), "doc_id", *DOC_KEYS)
    sketches_df = materialize(
        sketches_df.withColumn("document", document_key).drop(*DOC_KEYS)
    )
    nodes_df = materialize_and_clean_shuffles(
        sketches_df.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("document").alias("document"), first("registers").alias("registers"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates_df = _candidates(nodes_df, docs, similarity)
    trees_df = _resolve_roots(_link_to_pivots(candidates_df, similarity))
    edges_df = find_cross_tree_edges(candidates_df, trees_df, similarity, block_bytes)

    components_df = salted_join(
        trees_df, connected_components(edges_df).toDF("tree", "component"), ["tree"]
    )
    members_df = candidates_df.select("node", "digest", "document").join(
        components_df, "node"
    )
    members_df = materialize(
        members_df.select(
            "digest", "document", coalesce("component", "tree").alias("component")
        )
    )
    canonical_df = members_df.groupBy("component").agg(F.min("document").alias("first"))
    member_mapping_df = salted_join(members_df, canonical_df, ["component"]).select(
        "digest", "first"
    )
    node_mapping_df = nodes_df.select("digest", col("document").alias("first")).union(
        member_mapping_df
    )
    canonical_by_digest_df = node_mapping_df.groupBy("digest").agg(
        F.min("first").alias("first")
    )
    groups_df = salted_join(
        sketches_df.drop("registers"), canonical_by_digest_df, ["digest"]
    )
    return groups_df.withColumn("first", coalesce("first", "document"))


def _sketch_documents(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for docs in split_batches(batches):
        shingle_sets = similarity.shingle_sets(docs["text"])
        yield {name: docs[name] for name in ("doc_id", *DOC_KEYS)} | {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "registers": [
                registers.tobytes()
                for registers in sketch(shingle_sets, similarity.registers)
            ],
        }


def _candidates(
    nodes_df: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share ``buckets``, with their texts and ``centrality`` (total size of those buckets)."""
    band_bytes = similarity.band_registers * REGISTER_TYPE.itemsize
    # Explode the bands and use a single expression, so the generated code doesn't grow with the number of bands.
    bands_df = nodes_df.withColumn("band", explode(lit(list(range(similarity.bands)))))
    bucket = xxhash64(substring("registers", col("band") * band_bytes + 1, band_bytes))
    entries_df = bands_df.select("node", "band", bucket.alias("bucket"))
    shared_buckets_df = (
        entries_df.groupBy(*BUCKET_KEYS).count().filter(col("count") > 1)
    )
    node_buckets_df = materialize_and_clean_shuffles(
        salted_join(entries_df, shared_buckets_df, BUCKET_KEYS, "inner")
        .groupBy("node")
        .agg(
            collect_list(struct(*BUCKET_KEYS)).alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )
    candidates_df = nodes_df.join(node_buckets_df, "node").select(
        "*", *(col("document")[name].alias(name) for name in DOC_KEYS)
    )
    with_texts_df = (
        select_keyed_documents(docs)
        .dropDuplicates(DOC_KEYS)
        .join(candidates_df, list(DOC_KEYS))
        .drop(*DOC_KEYS)
    )
    return materialize_and_clean_shuffles(
        with_texts_df.withColumn("text_bytes", octet_length("text"))
    )


def _link_to_pivots(
    candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` with its parent as ``tree``: its pivot if they are near-duplicates, otherwise itself.

    A pivot always ranks higher than its node, so pivot edges cannot form cycles.
    """
    entries_df = candidates_df.select(
        inline("buckets"), struct("centrality", "node").alias("rank")
    )
    pivots_df = entries_df.groupBy(*BUCKET_KEYS).agg(F.max("rank").alias("pivot"))
    node_pivots_df = salted_join(entries_df, pivots_df, BUCKET_KEYS, "inner").filter(
        col("pivot") != col("rank")
    )
    pivot_counts_df = node_pivots_df.groupBy(
        col("rank.node").alias("node"), "pivot"
    ).count()
    best_pivots_df = pivot_counts_df.groupBy("node").agg(
        F.max(struct("count", "pivot"))["pivot"]["node"].alias("pivot")
    )

    comparison_cols = ("text", "registers", "n_shingles")
    node_data_df = candidates_df.select("node", *comparison_cols)
    pivot_data_df = node_data_df.toDF(
        "pivot", *(f"pivot_{name}" for name in comparison_cols)
    )
    pairs_df = salted_join(
        materialize_and_clean_shuffles(best_pivots_df),
        pivot_data_df,
        ["pivot"],
        "inner",
    ).join(node_data_df, "node")
    input_cols = map(col, node_data_df.columns[1:] + pivot_data_df.columns[1:])
    compared_df = with_computed_columns(
        pairs_df, "linked boolean", partial(_verify_pairs, similarity), *input_cols
    )
    parents_df = candidates_df.select("node").join(
        compared_df.filter("linked").select("node", "pivot"), "node", "left"
    )
    return materialize_and_clean_shuffles(
        parents_df.select("node", coalesce("pivot", "node").alias("tree"))
    )


def _verify_pairs(similarity: SimilarityConfig, *pair_columns: pa.Array) -> Columns:
    texts, registers, sizes = (
        pa.concat_arrays(arrays) for arrays in zip(pair_columns[:3], pair_columns[3:])
    )
    left, right = np.arange(len(texts)).reshape(2, -1)
    is_linked = similarity.may_be_linked(
        similarity.read_sketches(registers), sizes.to_numpy(), left, right
    )
    shingle_sets = [
        similarity.shingle_sets(texts.take(side[is_linked])) for side in (left, right)
    ]
    is_linked[is_linked] = list(map(similarity.are_linked, *shingle_sets))
    return {"linked": is_linked}


def _resolve_roots(parents_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the root of its ``tree`` by pointer jumping, which halves the depth on each iteration."""
    while True:
        grandparents_df = salted_join(
            parents_df, parents_df.toDF("tree", "onward"), ["tree"], "inner"
        )
        grandparents_df = materialize(
            grandparents_df.select(
                "node", "onward", (col("onward") != col("tree")).alias("moved")
            )
        )
        parents_df = grandparents_df.select("node", col("onward").alias("tree"))
        if grandparents_df.filter("moved").isEmpty():
            return parents_df
