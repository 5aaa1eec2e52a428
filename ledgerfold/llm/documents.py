"""Document keys and helpers for joining computed results back to their source rows."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    xxhash64,
)

from ledgerfold.llm.tasks import Columns, temp_column_name, with_computed_columns
from ledgerfold.operators.relational import get_latest_per_key

# Ids may be null or non-unique, so the key also includes a hash of the text (the tag). Only duplicates share a key.
DOC_KEYS = ("id", "tag")
NULL_ID = -(1 << 63)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def select_keyed_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's ``id``, ``tag`` and ``text``, plus any extra columns. A null id becomes ``NULL_ID``."""
    return docs.select(
        *(column.alias(name) for name, column in zip(DOC_KEYS, _doc_key_columns())),
        text(),
        *extra_cols,
    )


def apply_findings(
    docs: DataFrame, findings: DataFrame, schema: str, compute: Callable[..., Columns]
) -> DataFrame:
    """Left-join ``findings`` to the documents and add the columns ``compute`` derives from each text and its findings.

    ``findings`` must have at most one row per document key. For unmatched documents, ``compute`` gets null findings.
    """
    value_cols = [name for name in findings.columns if name not in DOC_KEYS]
    docs, key_cols = _with_doc_key(docs)
    temp_cols = [temp_column_name(name) for name in value_cols]
    joined = docs.join(
        findings.select(*DOC_KEYS, *value_cols).toDF(*key_cols, *temp_cols),
        key_cols,
        "left",
    )
    return with_computed_columns(
        joined, schema, compute, text(), *map(col, temp_cols)
    ).drop(*key_cols, *temp_cols)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the documents whose text satisfies ``predicate``, with their columns unchanged."""
    flag_col = temp_column_name("passes")
    return (
        with_computed_columns(
            docs,
            f"{flag_col} boolean",
            lambda texts: {flag_col: predicate(texts)},
            text(),
        )
        .filter(flag_col)
        .drop(flag_col)
    )


def select_one_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document for each document key in ``keys_df``."""
    docs, key_cols = _with_doc_key(docs)
    return (
        get_latest_per_key(docs, key_cols, key_cols)
        .join(keys_df.select(*DOC_KEYS).toDF(*key_cols), key_cols, "semi")
        .drop(*key_cols)
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other values and nulls are dropped, as are ids with
    conflicting labels.
    """
    valid_labels = labels.select(doc_id(), col("label").cast("int")).filter(
        isnotnull("doc_id") & col("label").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    return consistent_labels.withColumn("label", col("label") == 1)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``sample_size`` ids sampled by hash from ``clean_labels``."""
    sampled_labels = (
        clean_labels(labels).orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    return (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", text(), "label")
    )


def _doc_key_columns() -> tuple[Column, Column]:
    return coalesce(doc_id(), lit(NULL_ID)), xxhash64(col("text").cast("string"))


def _with_doc_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    key_cols = [temp_column_name(name) for name in DOC_KEYS]
    return docs.withColumns(dict(zip(key_cols, _doc_key_columns()))), key_cols
