"""Salted joins that split hot keys before the shuffle, with or without adaptive query execution.

The rows of a hot key are distributed across several salt values, and the other side's matching rows are replicated
for each. Other keys are not replicated. Sampling only selects the keys to salt: the result always equals a plain join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from ledgerfold.operators.relational import skew_join

MIN_BLOCK_ROWS_SETTING = "spark.ledgerfold.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 50_000
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 50_000
SAMPLES_PER_BLOCK = 20


def get_max_block_rows(rows: DataFrame, row_count: int) -> int:
    """Return the maximum number of rows per block. A key with more rows is considered hot."""
    conf = rows.sparkSession.conf
    num_blocks = min(
        int(conf.get("spark.sql.shuffle.partitions")) * BLOCKS_PER_PARTITION, MAX_BLOCKS
    )
    return max(
        row_count // num_blocks,
        int(conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS))),
        1,
    )


class HotKeys:
    """The hot keys of a DataFrame, detected once and reusable across joins. A null key can also be hot.

    The input is counted and sampled, so it should be materialized or cheap to compute. There are at most about
    ``MAX_BLOCKS`` hot keys. They are collected once, so they are identical across both join sides and task retries.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ):
        self._keys, self._salts = list(keys), None
        row_count = rows.count() if row_count is None else row_count
        max_block_rows = get_max_block_rows(rows, row_count)
        if row_count <= max_block_rows:
            return
        samples_per_block = min(SAMPLES_PER_BLOCK, max_block_rows)
        sample_by_key = rows.sample(samples_per_block / max_block_rows, seed=0).groupBy(
            struct(*keys).alias("_hot_key")
        )
        salt_counts = (
            sample_by_key.agg(ceil(count("*") / samples_per_block).alias("_salts"))
            .filter(col("_salts") > 1)
            .toArrow()
        )
        if len(salt_counts):
            self._salts = broadcast(rows.sparkSession.createDataFrame(salt_counts))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Left or inner join ``rows`` to a lookup with few rows per key, salting the hot keys.

        The salt is derived from the row's partition id. This needs no input column, also distributes duplicate rows,
        and does not depend on the order in which a retried task reads its input.
        """
        if how not in ("left", "inner"):
            raise ValueError("Only left and inner joins can be salted")
        if self._salts is None:
            return skew_join(rows, lookup_df, self._keys, how)
        salt_count = coalesce("_salts", lit(1))
        salted_df = self._with_salts(rows).withColumn(
            "_salt", spark_partition_id() % salt_count
        )
        replicated_df = self._with_salts(lookup_df).withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return (
            salted_df.drop("_salts")
            .join(replicated_df.drop("_salts"), [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            self._salts, struct(*self._keys) == col("_hot_key"), "left"
        ).drop("_hot_key")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized DataFrame whose keys may be heavily skewed to a lookup with few rows per key."""
    return HotKeys(rows, keys).join(rows, lookup_df, how)
