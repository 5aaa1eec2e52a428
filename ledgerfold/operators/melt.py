"""Helpers for unpivoting columns so the same statistics can be computed for all of them in one pass.

During aggregation, each column is identified by its index (``number``), which is a cheaper key than its name.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode


def melt_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into rows of column index (``number``) and ``value``, cast to double."""
    return df.select(
        posexplode(array(*columns).cast("array<double>")).alias("number", "value")
    )


def build_label_lookup(spark: SparkSession, **labels: Sequence) -> DataFrame:
    """Build a lookup from ``number`` to labels. Joining statistics to it keeps columns with no data in a report."""
    count = len(next(iter(labels.values())))
    return spark.createDataFrame(
        pa.table({"number": pa.array(range(count), pa.int32()), **labels})
    )
