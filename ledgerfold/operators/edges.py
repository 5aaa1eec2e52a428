"""Pre-partitioned edges that are shuffled once and reused across the joins of an iterative job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

EDGES_PER_TASK = 2_000_000
# A node is a hub if its out-degree exceeds both this share of a task's edges and MIN_HUB_EDGES.
HUB_SHARE_THRESHOLD = 0.25
MIN_HUB_EDGES = 10_000


class EdgesBySource:
    """Context manager that caches edges from ``node`` to ``dst``, partitioned by source node.

    Iterations then shuffle only the node values. A hub's edges are salted across several tasks, and its value is
    replicated to each. Pass materialized edges so cached partitions are cheap to recompute after executor loss.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        edge_count = edges.count()
        num_partitions = max(
            edge_count // EDGES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        edges_per_salt = max(
            edge_count / num_partitions * HUB_SHARE_THRESHOLD, MIN_HUB_EDGES
        )
        salt_counts = edges.groupBy("node").agg(
            ceil(count("*") / edges_per_salt).alias("_salts")
        )
        # Safe to broadcast: there are fewer than num_partitions / HUB_SHARE_THRESHOLD hubs.
        self._hubs = broadcast(
            spark.createDataFrame(salt_counts.filter(col("_salts") > 1).toArrow())
        )
        salted_edges = self._with_salts(edges).withColumn(
            "_salt", pmod(xxhash64("dst"), "_salts")
        )
        self._edges = (
            salted_edges.drop("_salts")
            .repartition(num_partitions, "node", "_salt")
            .sortWithinPartitions("node", "_salt")
        )

    def __enter__(self) -> "EdgesBySource":
        # Populate the cache eagerly: the optimizer only uses its partitioning once it is materialized.
        self._edges.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._edges.unpersist()

    def join(self, node_values: DataFrame, how: str) -> DataFrame:
        """Join the edges to ``node_values``, which must have at most one row per ``node``."""
        exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
        replicated_df = (
            self._with_salts(node_values)
            .withColumn("_salt", exploded_salts)
            .drop("_salts")
        )
        return self._edges.join(replicated_df, ["node", "_salt"], how).drop("_salt")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return df.join(self._hubs, "node", "left").fillna({"_salts": 1})
