"""Exact substring deduplication using Rabin-Karp hashes of sliding word windows.

There are about as many windows as words, so they are shuffled as arrays rather than as individual rows:

1. Documents are read in *blocks*. Each block records its local duplicate windows and emits each distinct hash once
   to a *bucket*. A passage shared by a third of the corpus therefore costs only one entry per block.
2. Each bucket finds its duplicate hashes and reports the matching windows back to their source blocks.
3. Each block merges its duplicate windows into maximal intervals per document.

Two windows are considered equal if they have the same 64-bit hash and the same bucket, assigned by a second hash.
Bucket size stays constant as the corpus grows, so the false positive probability stays near 1e-13 per window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from ledgerfold.llm import ragged
from ledgerfold.llm.documents import DOC_KEYS, select_keyed_documents, apply_findings
from ledgerfold.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    shuffle_partitions,
    split_batches,
    slice_texts,
)
from ledgerfold.llm.words import WordSpans, bytes_to_texts
from ledgerfold.scratch import materialize_and_clean_shuffles

WINDOW_WORDS = 35
# Target bytes of input text per block, and per hash bucket.
BLOCK_BYTES = 8 << 20
MIN_BUCKETS_PER_TASK = 4

_BUCKET_BASE = 0xD6E8FEB86659FD93
# ``steps`` holds a block's window start positions, delta-encoded because small integers compress well. A block's
# metadata message has a negative bucket, no hashes, and the block's document list.
_MESSAGE_SCHEMA = (
    "bucket long, block long, hashes array<long>, steps array<int>,"
    " documents array<struct<id: long, tag: long, words: long>>"
)
_INTERVALS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, even within
    one document, so duplicate rows are all emptied. Whitespace between the remaining words is preserved.

    Adds ``n_words`` (the original count), ``n_removed``, and ``removed`` (maximal, end-exclusive intervals of word
    indices). Texts that are null or shorter than the window are unchanged.
    """
    result_schema = (
        f"text string, n_words long, n_removed long, removed {_INTERVALS_SCHEMA}"
    )
    return apply_findings(
        docs,
        find_repeated_intervals(docs, window, block_bytes),
        result_schema,
        _remove_intervals,
    )


def find_repeated_intervals(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the key columns and ``removed`` intervals of each document that contains a duplicate window."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    total_bytes = (
        docs.select(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    buckets = max(
        total_bytes // block_bytes,
        MIN_BUCKETS_PER_TASK * shuffle_partitions(docs.sparkSession),
    )

    # Sort so that a retried task produces the same blocks.
    sorted_docs = select_keyed_documents(docs).sortWithinPartitions(*DOC_KEYS)
    hashes_df = map_batches(
        sorted_docs,
        _MESSAGE_SCHEMA,
        partial(_emit_window_hashes, window, buckets, block_bytes),
    )
    duplicates_df = map_groups(
        hashes_df, "bucket", _MESSAGE_SCHEMA, _find_duplicate_windows
    )
    intervals_df = map_groups(
        duplicates_df,
        "block",
        f"id long, tag long, removed {_INTERVALS_SCHEMA}",
        partial(_merge_windows, window),
    )
    return materialize_and_clean_shuffles(intervals_df.dropDuplicates(DOC_KEYS))


def _emit_window_hashes(
    window: int, buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for docs in split_batches(batches, block_bytes):
        block_id = (
            xxhash.xxh3_64_intdigest(np.concatenate([docs["id"], docs["tag"]])) >> 1
        )
        word_counts, starts, hashes, bucket_hashes = _hash_windows(docs["text"], window)
        is_duplicate, distinct_indices = ragged.find_duplicates(hashes)
        doc_metadata = pa.StructArray.from_arrays(
            [docs["id"], docs["tag"], word_counts], ["id", "tag", "words"]
        )
        yield {
            "bucket": [~block_id],
            "block": [block_id],
            "hashes": [None],
            "steps": _delta_encode(
                starts[is_duplicate], np.array([0, is_duplicate.sum()])
            ),
            "documents": ragged.to_lists(doc_metadata, np.array([0, len(docs)])),
        }

        packed_keys = np.sort(
            bucket_hashes[distinct_indices] % buckets << 32 | distinct_indices
        )
        bucket_ids = packed_keys >> 32
        window_indices = packed_keys & 0xFFFFFFFF
        offsets = ragged.run_offsets(bucket_ids)
        yield {
            "bucket": bucket_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id),
            "hashes": ragged.to_lists(hashes[window_indices].view(np.int64), offsets),
            "steps": _delta_encode(starts[window_indices], offsets),
            "documents": pa.nulls(len(offsets) - 1),
        }


def _hash_windows(texts: pa.Array, window: int) -> list[np.ndarray]:
    """Return each text's word count, and each window's start index, hash and 32-bit bucket hash."""
    chunks, word_offset = [], 0
    for text_slice in slice_texts(texts):
        words = WordSpans(texts[text_slice])
        starts = words.window_starts(window)
        hashes = words.rolling_hashes(starts, starts + window)
        bucket_hashes = (
            words.rolling_hashes(starts, starts + window, _BUCKET_BASE) >> 32
        )
        chunks.append(
            (words.counts, starts + word_offset, hashes, bucket_hashes.view(np.int64))
        )
        word_offset += len(words)
    return [np.concatenate(column) for column in zip(*chunks)]


def _find_duplicate_windows(messages: pa.RecordBatch) -> Columns:
    if messages["bucket"][0].as_py() < 0:
        return messages
    hashes, offsets = ragged.from_lists(messages["hashes"])
    is_duplicate, _ = ragged.find_duplicates(hashes.to_numpy())
    counts = ragged.segment_sums(is_duplicate, offsets)
    source_blocks = messages.select(["bucket", "block"]).filter(counts > 0)
    return {
        "bucket": source_blocks["bucket"],
        "block": source_blocks["block"],
        "hashes": pa.nulls(len(source_blocks)),
        "steps": _delta_encode(
            _delta_decode(messages["steps"])[is_duplicate],
            ragged.sizes_to_offsets(counts[counts > 0]),
        ),
        "documents": pa.nulls(len(source_blocks)),
    }


def _merge_windows(window: int, messages: pa.RecordBatch) -> Columns:
    """Merge each document's overlapping or adjacent windows into intervals."""
    doc_metadata = messages["documents"].drop_null()[0].values
    doc_offsets = ragged.sizes_to_offsets(doc_metadata.field("words").to_numpy())
    starts = np.sort(_delta_decode(messages["steps"]))
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    runs = ragged.run_offsets(
        doc_indices, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    starts -= doc_offsets[doc_indices]
    intervals = pa.StructArray.from_arrays(
        [starts[runs[:-1]], starts[runs[1:] - 1] + window], ["start", "end"]
    )

    doc_indices = doc_indices[runs[:-1]]
    offsets = ragged.run_offsets(doc_indices)
    affected_docs = doc_metadata.take(doc_indices[offsets[:-1]])
    return {
        "id": affected_docs.field("id"),
        "tag": affected_docs.field("tag"),
        "removed": ragged.to_lists(intervals, offsets),
    }


def _delta_encode(starts: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    deltas = np.where(
        ragged.local_indices(offsets) == 0, starts, np.diff(starts, prepend=0)
    )
    return ragged.to_lists(deltas.astype(np.int32), offsets)


def _delta_decode(encoded: pa.ListArray) -> np.ndarray:
    deltas, offsets = ragged.from_lists(encoded)
    prefix_sums = ragged.sizes_to_offsets(deltas.to_numpy())
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _remove_intervals(texts: pa.Array, removed: pa.ListArray) -> Columns:
    """Remove the given word intervals, including their trailing whitespace, from each text."""
    words = WordSpans(texts)
    intervals, offsets = ragged.from_lists(removed)
    doc_indices = ragged.owners(offsets)
    word_starts, word_ends = (
        intervals.field(name).to_numpy() + words.offsets[doc_indices]
        for name in ("start", "end")
    )
    byte_starts = words.starts[word_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends],
        words.byte_offsets[doc_indices + 1],
    )
    cleaned_texts = bytes_to_texts(
        words.data[~ragged.interval_mask(len(words.data), byte_starts, byte_ends)],
        words.byte_offsets
        - ragged.sizes_to_offsets(
            ragged.segment_sums(byte_ends - byte_starts, offsets)
        ),
    )
    return {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": ragged.segment_sums(word_ends - word_starts, offsets),
        "removed": ragged.to_lists(intervals, offsets),
    }
